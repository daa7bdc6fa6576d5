"""Text operators on small made-up texts, against plain versions and the tokenizers themselves."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from portwise.llm import personal_data, secrets
from portwise.llm.language import fit_languages, identify_languages, is_held_out, predict_language
from portwise.llm.near_duplicates import near_duplicates
from portwise.llm.queries import sentence_piece_ids
from portwise.llm.repetition import repeat_lengths, repetition_rules
from portwise.llm.sentence_pieces import UnitIds, decode_ids, encode_texts, piece_table
from portwise.llm.spans import spans_text
from portwise.llm.tokens import WordIds
from portwise.session import ship_package

SCHEMA = "doc_id long, text string, spans string, kept int"  # the last two clash with results


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_repetition_matches_counted_windows(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice("abc") for _ in range(draw.randint(0, 40))) for _ in range(150)]
    texts += [None, "", "\n\n", "one two\none two\n", "a " * 3000, "x" * 50_000]
    rows = frame(spark, texts).select("doc_id", repetition_rules(F.col("text")).alias("r")).select("doc_id", "r.*")
    for row in rows.collect():
        words = (texts[row.doc_id] or "").split()
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert frame(spark, ["a"]).where("doc_id < 0").select(repetition_rules(F.col("text"))).count() == 0


def test_repeats_among_more_than_two_million_distinct_words():
    words = np.arange(1, 2_200_001)
    assert not repeat_lengths(words).any()
    words = np.concatenate([words, words[2_150_000:2_150_007]])
    lengths = repeat_lengths(words)
    assert lengths.max() == 7 and np.flatnonzero(lengths == 7).tolist() == [2_150_000, 2_200_000]


def test_languages_of_held_out_texts(spark):
    draw = random.Random(4)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ber", "ung", "ein"]}
    text = lambda k: " ".join("".join(draw.choices(sounds[k], k=3)) for _ in range(30))
    sample = spark.createDataFrame([(i, k, text(k)) for i, k in enumerate(["aa", "bb"] * 20)], "id long, label string, text string")
    wanted = ["aa", "bb"] * 10
    texts = [*map(text, wanted), None, "", "12 34 !"]
    model = fit_languages(sample)
    rows = frame(spark, texts).select("doc_id", predict_language(F.col("text"), model).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang_pred for r in rows] == [*wanted, "und", "und", "und"]
    assert all(0 <= r.p.score <= 1 for r in rows)
    nothing = fit_languages(sample.where("id < 0"))
    assert frame(spark, texts).select(predict_language(F.col("text"), nothing)["lang_pred"]).distinct().collect()[0][0] == "und"


def test_every_labelled_text_teaches(spark):
    # made-up texts of two languages, 600 of each; the text that is last by id hash changes
    words = {"aa": "kalomitu ", "bb": "schberung "}
    docs = spark.createDataFrame([(i, words[k] * (i % 7 + 1), k) for i, k in enumerate(["aa", "bb"] * 600)], "doc_id long, text string, lang string")
    last = docs.where(~is_held_out(F.col("doc_id"))).orderBy(F.desc(F.xxhash64("doc_id"))).first().doc_id
    changed = docs.withColumn("text", F.when(F.col("doc_id") == last, "kaschber").otherwise(F.col("text")))
    before, after = (identify_languages(d).where("doc_id = 1").first().score for d in (docs, changed))
    assert abs(before - after) > 1e-9


def test_unlabelled_languages_are_left_out(spark):
    # made-up languages; nobody has labelled the texts of the last two
    draw = random.Random(5)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ber", "ung", "ein"], "cc": ["zwy", "prz", "ow", "dje"], "dd": ["привет", "река"]}
    text = lambda k: " ".join("".join(draw.choices(sounds[k], k=3)) for _ in range(30))
    rows = [(i, text(k), k if k in ("aa", "bb") else None) for i, k in enumerate(["aa", "bb"] * 60 + ["cc", "dd"] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unknown_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(120))


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, words):
    draw = random.Random(words)
    base = [[f"w{draw.randint(0, 400)}" for _ in range(60)] for _ in range(6)]
    texts = [None, "", "one", "ONE", " "]
    for original in base:
        for _ in range(12):
            copy = original.copy()
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(60)] = f"n{draw.randint(0, 9999)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts), words=words).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_labels_lead_to_further_identifiers(spark):
    # made-up contacts: the label is learnt from the numbers that the pattern knows
    texts = [f"please call tel: +1 555 010 {1000 + i} today" for i in range(6)]
    texts += ["or tel: 5550199 now", "part: 12345678", "a@b.example and 4111 1111 1111 1111, 10.0.0.300", None, ""]
    rows = personal_data.find_personal_data(frame(spark, texts))
    shown = spans_text(F.col("spans"), [*personal_data.KINDS, personal_data.LABELLED], kind_first=True)
    found = {r.doc_id: r.s for r in rows.select("doc_id", shown.alias("s")).collect()}
    assert found[0] == "phone:17:32"
    assert [found[i] for i in range(6, 11)] == ["labelled:8:15", "", "email:0:11,card:16:35", "", ""]


def test_phrases_lead_to_further_identifiers(spark):
    # made-up contacts in running prose
    texts = [f"{w} call me on +1 555 010 {1000 + i} {w}" for i, w in enumerate(["now", "or", "please", "then"])]
    texts += [f"{w} write to {w}@mail.example {w}" for w in ["ann", "bob", "cy", "dee"]]
    texts += ["you can call me on 5550199 tonight", "ring and call me on 112.", "and write to dee@localhost today", "berth 5550199 is free"]
    rows = personal_data.find_personal_data(frame(spark, texts)).where("doc_id >= 8").orderBy("doc_id").collect()
    found = [[texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows]
    assert found == [["5550199"], ["112"], ["dee@localhost"], []]


def test_trust_goes_along_a_chain_of_contexts(spark):
    # every context shares its values with the next one only
    rows = [(f"c{k}", f"{10_000 + 3 * j + i}", k == 0) for k in range(7) for j in {max(k - 1, 0), k} for i in range(3)]
    trusted = personal_data.trusted_labels(spark.createDataFrame(rows, "label string, value string, known boolean"))
    assert sorted(r.label for r in trusted.collect()) == [f"c{k}" for k in range(7)]


def test_secrets_with_and_without_a_known_name(spark):
    # made-up credentials
    draw = random.Random(6)
    code = lambda: "".join(draw.choices("0123456789abcdef", k=32))
    texts = [f"log in with password={code()} there" for _ in range(40)]
    texts += [f"room {draw.randint(1, 99)} at 10:{draw.randint(10, 59)} on day {draw.randint(1, 30)}" for _ in range(40)]
    texts += ["log in with phrase=k3vq8z1m0p7xw2r9t5yn4hj6g8s1u0ql there", None, "", "1 " * 5000]
    docs = frame(spark, texts)
    model = secrets.learn_secrets(docs.where("doc_id < 80"))
    found = {r.doc_id: r.s for r in docs.select("doc_id", secrets.find_secrets(F.col("text"), model).alias("s")).collect()}
    assert all({s.kind for s in found[i]} == {"assign", "hex"} for i in range(40))
    assert [s.kind for s in found[80]] == [secrets.LEARNT]
    assert not any(found[i] for i in [*range(40, 80), 81, 82, 83])
    clean = docs.select("doc_id", secrets.redact_secrets(F.col("text"), model).alias("t")).collect()
    assert {r.t for r in clean if r.doc_id < 40} == {"log in with [secret] there"}
    assert secrets.learn_secrets(docs.where("doc_id between 40 and 79")) is None


def test_secrets_of_letters_alone(spark):
    # made-up credentials
    draw = random.Random(8)
    code = lambda: "".join(draw.choice("abcdefghijkmnopqrstuvwxyz") + draw.choice("ABCDEFGHJKLMNPQRSTUVWXYZ") for _ in range(9))
    texts = [f"please log in with password={code()} there" for _ in range(40)]
    texts += ["please wait for the Harbour Master in front of the northern gate"] * 40
    texts += ["please log in with phrase=QwErTyUiOpAsDfGhJk there"]
    texts += ["please log in with password=QwErTyUiOpAs&phrase=ZxCvBnMaSdFgHjKl there"]
    texts += ['please log in with {"password":"QwErTyUiOpAs","phrase":"ZxCvBnMaSdFgHjKl"} there']
    docs = frame(spark, texts)
    model = secrets.learn_secrets(docs.where("doc_id < 80"))
    clean = docs.select("doc_id", secrets.redact_secrets(F.col("text"), model).alias("t")).where("doc_id >= 40").collect()
    assert {r.t for r in clean} == {
        texts[40], "please log in with phrase=[secret] there", "please log in with [secret]&phrase=[secret] there",
        'please log in with {"[secret]","phrase":"[secret]"} there',
    }


def test_stretches_decode_like_the_whole_sequence():
    draw = np.random.default_rng(1)
    for _ in range(500):
        scores, steps = draw.normal(size=(draw.integers(1, 15), 3)) * 2 + [2, 0, 0], draw.normal(size=(3, 3))
        steps[0, 2] = secrets.IMPOSSIBLE
        whole = [(k, tag) for k, tag in enumerate(secrets.best_tags(scores, steps)) if tag]
        assert secrets.secret_words(scores, steps) == whole


def test_sentence_pieces_equal_the_encoder_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(9)
    texts = ["".join(draw.choices(["a", "e", "in", "the", " ", "  ", "\n", "ß", "日", "🙂", "1", "."], k=20)) for _ in range(80)]
    encoded = encode_texts(frame(spark, [*texts, None, ""])).collect()
    assert {r.doc_id: r.ids for r in encoded} == {i: model.encode(t or "") for i, t in enumerate([*texts, None, ""])}
    decoded = decode_ids(spark.createDataFrame(encoded, "doc_id long, ids array<int>")).collect()
    assert {r.doc_id: r.text for r in decoded} == dict(enumerate([*texts, "", ""]))


def test_a_long_text_without_spaces_is_encoded(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(3)
    text = "".join(draw.choices(["a", "e", "in", "the", "ß", "日", "st", "1"], k=10_000))
    assert encode_texts(frame(spark, [text])).first().ids == model.encode(text)


def test_ids_of_a_table_come_with_what_they_decode_to(spark, tmp_path):
    texts = ["Grüße aus  dem Hafen\n", "日本 🙂", "", None]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.decoded_sha256 for r in sentence_piece_ids(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_units_are_encoded_once_and_texts_never_shuffled(spark):
    known = UnitIds(piece_table())
    assert known["▁harbour"] is known["▁harbour"] and list(known) == ["▁harbour"]
    assert known["▁" + "x" * 100] and len(known) == 1  # long units aren't remembered
    texts = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    assert "Exchange" not in encode_texts(texts)._jdf.queryExecution().executedPlan().toString()


def test_words_are_encoded_once_whatever_mark_follows():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Port, port. (port) port", "don't. it'll; x.'s a.b,c é, ñ: \"né\" end<|endoftext|>. \u65e5. $$$ no$$$ 3.", ""]
    words, whole = WordIds(path), Tokenizer.from_file(path)
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words([t.encode() for t in texts])] == expected
    assert sum(b"port" in word for word in words.known) == 2  # alone and behind the bracket


def test_marks_behind_words_are_units_of_their_own():
    known = UnitIds(piece_table())
    assert known.units("port, port.  é! ".encode()) == ["▁port", ",", "▁port", ".", "▁▁é", "!", "▁"]
