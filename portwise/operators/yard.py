"""Container yard: the terminal's write log (gate-ins, moves, lifecycle events) folded into state.

Commands are applied in arrival order (``seq``), never by event time. Rows repeating a ``seq`` are
copies and count once. Per container:

* a gate_in is accepted when it is valid; a move or event when it is valid and the container was
  gated in by an earlier accepted gate_in (or is in a prior snapshot);
* type, size, carrier, flags, value and creation time come from the first accepted gate_in, port
  and terminal from the last; the position from the last accepted move (never cleared); the
  status from the last accepted command.

Everything that only needs "first/last by seq" is a plain aggregate (``min_by``/``max_by``), which
Spark pre-aggregates map-side, so a container holding a large share of the log costs no more than
any other. The per-command values that depend on earlier commands (a move's previous position, the
terminal at that moment, whether the container was already gated in) use the bucketed running
values of :mod:`portwise.functions.ordering`.

A prior snapshot takes part as one synthetic row per container placed before every command; the fold only
takes the values that its containers start from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ordering
from ..functions.exact import pct
from ..schemas import CONTAINER_SIZES, EVENT_STATUS, EVENT_TYPES, GONE_STATUSES

GATE_IN, MOVE, EVENT, PRIOR = "gate_in", "move", "event", "prior"
PRIOR_SEQ = -1

STATE_COLUMNS = [
    "container_number", "iso_type_code", "size_feet", "status", "current_block", "current_row", "current_bay",
    "current_tier", "port_key", "terminal_key", "vessel_key", "carrier_key", "is_hazardous", "is_reefer",
    "cargo_value_usd", "created_at",
]

LOG_COLUMNS = [
    "event_id", "container_number", "port_call_id", "event_type", "from_position", "to_position", "operator",
    "event_timestamp", "created_at", "terminal_key",
]

COMMAND_COLUMNS = [
    "seq", "kind", "received_at", "container_number", "operator", "iso_type_code", "size_feet", "port_key",
    "terminal_key", "carrier_key", "is_hazardous", "is_reefer", "cargo_value_usd", "to_block", "to_row", "to_bay",
    "to_tier", "port_call_id", "event_type", "event_timestamp", "from_position", "to_position",
]

#: What the audit log and the rejects take from a command itself.
OUTCOME_COLUMNS = [
    "seq", "kind", "received_at", "container_number", "operator", "to_block", "to_row", "to_bay", "to_tier",
    "port_call_id", "event_type", "event_timestamp", "from_position", "to_position",
]

#: Commands of one container that a single task takes; more are dealt over several by ranges of seq.
MOST_PER_CONTAINER = 200_000


def _map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def _fails(cond: Column) -> Column:
    """A rule fails when its check is false or cannot be evaluated (a NULL required field)."""
    return ~F.coalesce(cond, F.lit(False))


def position(block: Column, row: Column, bay: Column, tier: Column) -> Column:
    """'BLOCK:ROW:BAY:TIER'; NULL when any part is NULL (``concat_ws`` would silently skip it)."""
    return F.concat(block, F.lit(":"), row.cast("string"), F.lit(":"), bay.cast("string"), F.lit(":"),
                    tier.cast("string"))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def validate(
    cmds: DataFrame, ports: DataFrame, terminals: DataFrame, carriers: DataFrame, calls: DataFrame | None = None
) -> DataFrame:
    """Commands with the container number upper-cased, ``reasons`` (the request rules each one
    breaks) and ``valid``.

    Copies of a seq are kept here: first/last-by-seq aggregates are unaffected by them, and the
    fold drops them after its one shuffle by container (copies share container and seq), so the
    log is never shuffled by seq just to deduplicate it. Dimension lookups are joins against small
    tables. The call lookup is a join on port_call_id; commands without a call id get a distinct
    negative key so they spread over tasks instead of all hashing to the partition of NULL. Gate-ins
    alone need no ``calls``; without them every call id counts as unknown.
    """
    c = cmds.select(*COMMAND_COLUMNS).withColumn("container_number", F.upper("container_number"))
    port_ok = ports.select("port_key", F.lit(True).alias("_port_ok")).dropDuplicates(["port_key"])
    terminal_ok = terminals.select("terminal_key", F.lit(True).alias("_terminal_ok")).dropDuplicates(["terminal_key"])
    carrier_ok = carriers.select("carrier_key", F.lit(True).alias("_carrier_ok")).dropDuplicates(["carrier_key"])
    c = (
        c.join(port_ok, "port_key", "left")
        .join(terminal_ok, "terminal_key", "left")
        .join(carrier_ok, "carrier_key", "left")
    )
    if calls is None:
        c = c.withColumn("_call_ok", F.lit(None).cast("boolean"))
    else:
        call_ok = calls.select(
            F.col("port_call_id").alias("_call_key"), F.lit(True).alias("_call_ok")
        ).dropDuplicates(["_call_key"])
        call_key = F.coalesce(F.col("port_call_id"), -1 - F.pmod(F.col("seq"), F.lit(4096)))
        c = c.withColumn("_call_key", call_key).join(call_ok, "_call_key", "left")
    kind = F.col("kind")
    is_gate, is_move, is_event = kind == GATE_IN, kind == MOVE, kind == EVENT
    rules = [
        (F.lit(True), _fails(F.length("container_number") == 11), "container_number"),
        (F.lit(True), _fails(_length_between(F.col("operator"), 1, 100)), "operator"),
        (is_gate, _fails(F.length("iso_type_code") == 4), "iso_type_code"),
        (is_gate, _fails(F.col("size_feet").between(20, 48)), "size_range"),
        (is_gate, _fails(F.col("size_feet").isin(*CONTAINER_SIZES)), "size_value"),
        (is_gate, _fails(_positive("port_key") & F.col("_port_ok").isNotNull()), "port_key"),
        (is_gate, _fails(_positive("terminal_key") & F.col("_terminal_ok").isNotNull()), "terminal_key"),
        (is_gate, _fails(_positive("carrier_key") & F.col("_carrier_ok").isNotNull()), "carrier_key"),
        (is_gate, _fails(F.coalesce(F.col("cargo_value_usd"), F.lit(0)) >= 0), "cargo_value"),
        (is_move, _fails(_length_between(F.col("to_block"), 1, 10)), "to_block"),
        (is_move, _fails(_positive("to_row") & _positive("to_bay") & _positive("to_tier")), "position"),
        (is_event, _fails(F.col("event_type").isin(*EVENT_TYPES)), "event_type"),
        (is_event, F.col("event_timestamp").isNull(), "event_timestamp"),
        (is_move | is_event, F.col("port_call_id").isNotNull() & F.col("_call_ok").isNull(), "port_call_id"),
    ]
    reasons = F.array_compact(F.array(*[F.when(applies & broken, F.lit(name)) for applies, broken, name in rules]))
    return c.select(*COMMAND_COLUMNS, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def command_reasons(validated: DataFrame) -> DataFrame:
    """validate_commands: one row per (seq, reason) of every invalid command (copies count once)."""
    return validated.select("seq", F.explode("reasons").alias("reason")).distinct()


def _length_between(col: Column, lo: int, hi: int) -> Column:
    return F.length(col).between(lo, hi)


def _positive(col: str) -> Column:
    return F.col(col) > 0


def _status_set() -> Column:
    kind = F.col("kind")
    return (
        F.when(kind == GATE_IN, F.lit("on-terminal"))
        .when(kind == MOVE, F.lit("in-yard"))
        .when(kind == EVENT, F.try_element_at(_map(EVENT_STATUS), F.col("event_type")))
    )


def _prior_rows(prior: DataFrame) -> DataFrame:
    """A snapshot as synthetic commands placed before the log: gate-in, position and status in one row."""
    return prior.select(
        F.lit(PRIOR_SEQ).cast("long").alias("seq"),
        F.lit(PRIOR).alias("kind"),
        F.col("created_at").alias("received_at"),
        "container_number",
        F.lit(None).cast("string").alias("operator"),
        "iso_type_code", "size_feet", "port_key", "terminal_key", "carrier_key", "is_hazardous", "is_reefer",
        "cargo_value_usd",
        F.col("current_block").alias("to_block"),
        F.col("current_row").alias("to_row"),
        F.col("current_bay").alias("to_bay"),
        F.col("current_tier").alias("to_tier"),
        F.lit(None).cast("long").alias("port_call_id"),
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("timestamp").alias("event_timestamp"),
        F.lit(None).cast("string").alias("from_position"),
        F.lit(None).cast("string").alias("to_position"),
        F.array().cast("array<string>").alias("reasons"),
        F.lit(True).alias("valid"),
        F.col("status").alias("_prior_status"),
    )


def _with_roles(rows: DataFrame) -> DataFrame:
    kind = F.col("kind")
    valid = F.col("valid")
    return rows.withColumns(
        {
            "_is_gate": valid & kind.isin(GATE_IN, PRIOR),
            "_is_move": valid & ((kind == MOVE) | ((kind == PRIOR) & F.col("to_block").isNotNull())),
            "_status": F.when(kind == PRIOR, F.col("_prior_status")).otherwise(_status_set()),
        }
    )


def _union_prior(validated: DataFrame, prior: DataFrame | None) -> DataFrame:
    rows = validated.withColumn("_prior_status", F.lit(None).cast("string"))
    if prior is not None:
        rows = _prior_rows(prior).unionByName(rows)
    return _with_roles(rows)


def container_state(validated: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """The container master: one row per container with an accepted gate-in (or in ``prior``).

    A single aggregate keyed by container number; every field is a first or last value by seq.
    """
    rows = _union_prior(validated.where(F.col("valid")), prior)
    seq = F.col("seq")
    gate_seq, move_seq = F.when(F.col("_is_gate"), seq), F.when(F.col("_is_move"), seq)
    first_gate = F.struct(
        "iso_type_code", "size_feet", "carrier_key",
        F.coalesce(F.col("is_hazardous"), F.lit(False)).alias("is_hazardous"),
        F.coalesce(F.col("is_reefer"), F.lit(False)).alias("is_reefer"),
        F.coalesce(F.col("cargo_value_usd"), F.lit(0).cast("decimal(15,2)")).alias("cargo_value_usd"),
        F.col("received_at").alias("created_at"),
    )
    agg = rows.groupBy("container_number").agg(
        F.min(gate_seq).alias("_first_gate_seq"),
        F.min_by(first_gate, gate_seq).alias("_first"),
        F.max_by(F.struct("port_key", "terminal_key"), gate_seq).alias("_last_gate"),
        F.max(move_seq).alias("_last_move_seq"),
        F.max_by(F.struct("to_block", "to_row", "to_bay", "to_tier"), move_seq).alias("_last_move"),
        F.max_by("_status", seq).alias("status"),
    )
    placed = F.col("_last_move_seq") >= F.col("_first_gate_seq")
    return agg.where(F.col("_first_gate_seq").isNotNull()).select(
        "container_number",
        F.col("_first.iso_type_code").alias("iso_type_code"),
        F.col("_first.size_feet").alias("size_feet"),
        "status",
        F.when(placed, F.col("_last_move.to_block")).alias("current_block"),
        F.when(placed, F.col("_last_move.to_row")).alias("current_row"),
        F.when(placed, F.col("_last_move.to_bay")).alias("current_bay"),
        F.when(placed, F.col("_last_move.to_tier")).alias("current_tier"),
        F.col("_last_gate.port_key").alias("port_key"),
        F.col("_last_gate.terminal_key").alias("terminal_key"),
        F.lit(None).cast("int").alias("vessel_key"),
        F.col("_first.carrier_key").alias("carrier_key"),
        F.col("_first.is_hazardous").alias("is_hazardous"),
        F.col("_first.is_reefer").alias("is_reefer"),
        F.col("_first.cargo_value_usd").alias("cargo_value_usd"),
        F.col("_first.created_at").alias("created_at"),
    )


def fold(validated: DataFrame, prior: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """Every distinct command annotated with its outcome.

    Adds ``accepted``, ``not_gated_in``, ``terminal_at`` (the container's terminal at that seq) and
    ``placed_before`` (the position the container held before it). Running values are computed per
    (container, seq bucket), see :func:`portwise.functions.ordering.carry_forward`. A prior snapshot only
    gives the values that its containers start from.
    """
    if width is None:
        width = ordering.bucket_width(validated, "seq")
    # One shuffle by (container, seq range) serves the copy removal and the running values.
    rows = (
        _union_prior(validated, None)
        .withColumn("_bucket", ordering.bucket_of(F.col("seq"), width))
        .repartition("container_number", "_bucket")
        .dropDuplicates(["container_number", "_bucket", "seq"])
    )
    gate = F.when(F.col("_is_gate"), F.struct(F.col("seq").alias("seq"), F.col("terminal_key").alias("terminal")))
    target = position(F.col("to_block"), F.col("to_row"), F.col("to_bay"), F.col("to_tier"))
    move = F.when(F.col("_is_move"), F.struct(F.col("seq").alias("seq"), target.alias("position")))
    before = None
    if prior is not None:
        start = F.lit(PRIOR_SEQ).cast("long")
        held = position(F.col("current_block"), F.col("current_row"), F.col("current_bay"), F.col("current_tier"))
        before = prior.select(
            "container_number", ordering.bucket_of(start, width).alias("_bucket"),
            F.struct(start.alias("seq"), F.col("terminal_key").alias("terminal")).alias("_gate"),
            start.alias("_first_gate"),
            F.when(F.col("current_block").isNotNull(), F.struct(start.alias("seq"), held.alias("position"))).alias("_move"),
        )
    carried = ordering.carry_forward(rows, "container_number", "seq", "_bucket", [
        ordering.Carry("_gate", gate, inclusive=True),
        ordering.Carry("_first_gate", F.when(F.col("_is_gate"), F.col("seq")), inclusive=True, earliest=True),
        ordering.Carry("_move", move),
    ], before)
    kind = F.col("kind")
    gated = F.col("_gate").isNotNull()
    # A move before the first gate-in was refused, and so were all before it.
    placed = F.when(F.col("_move.seq") >= F.col("_first_gate"), F.col("_move.position"))
    return carried.withColumns(
        {
            "not_gated_in": kind.isin(MOVE, EVENT) & ~gated,
            "accepted": F.col("valid") & ((kind == GATE_IN) | gated),
            "terminal_at": F.col("_gate.terminal"),
            "placed_before": placed,
        }
    ).drop("_gate", "_first_gate", "_move", "_bucket", "_is_gate", "_is_move", "_prior_status")


def busy_containers(cmds: DataFrame, most: int = MOST_PER_CONTAINER) -> list[str]:
    """Containers with more than ``most`` commands; there is at most one for every ``most`` commands."""
    counts = cmds.groupBy(F.upper("container_number").alias("number")).agg(F.count(F.lit(1)).alias("n"))
    return [r["number"] for r in counts.where(F.col("n") > most).select("number").collect()]


def _range_starts(rows: DataFrame) -> DataFrame:
    """One row for each container and ``_range`` of seq, with what its earlier commands had set.

    ``_more`` tells whether the container has commands in a later range.
    """
    order = Window.partitionBy("container_number").orderBy("_range")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    picks = {"_first": (F.min_by, F.first), "_gate": (F.max_by, F.last), "_move": (F.max_by, F.last), "_set": (F.max_by, F.last)}
    ranges = rows.groupBy("container_number", "_range").agg(
        *[by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c, (by, _) in picks.items()])
    return ranges.select(
        "container_number", "_range", F.lead("_range").over(order).isNotNull().alias("_more"),
        F.lit(PRIOR).alias("kind"), F.lit(PRIOR_SEQ - 1).cast("long").alias("seq"), F.lit(True).alias("valid"),
        *[pick(c, ignorenulls=True).over(earlier).alias(c) for c, (_, pick) in picks.items()],
    )


def fold_with_state(
    validated: DataFrame, prior: DataFrame | None = None, busy: list[str] | None = None, width: int = 1
) -> DataFrame:
    """The outcome of every distinct command as in :func:`fold`, and the new container master in the same pass.

    A container's last row also has its ``state``. Containers of ``prior`` without commands give a row of
    kind ``prior``. One task takes all commands of a container, but those of ``busy`` containers are dealt
    over tasks by ranges of seq of this ``width``, each of which starts from what the earlier ones have set.
    """
    gate, move = F.col("_is_gate"), F.col("_is_move")
    rows = _union_prior(validated, prior).select(
        *OUTCOME_COLUMNS, "reasons", "valid",
        F.when(gate, F.struct(
            "seq", "iso_type_code", "size_feet", "carrier_key",
            F.coalesce(F.col("is_hazardous"), F.lit(False)).alias("is_hazardous"),
            F.coalesce(F.col("is_reefer"), F.lit(False)).alias("is_reefer"),
            F.coalesce(F.col("cargo_value_usd"), F.lit(0).cast("decimal(15,2)")).alias("cargo_value_usd"),
            F.col("received_at").alias("created_at"),
        )).alias("_first"),
        F.when(gate, F.struct("port_key", "terminal_key")).alias("_gate"),
        F.when(move, F.struct("seq", "to_block", "to_row", "to_bay", "to_tier")).alias("_move"),
        F.when(F.col("valid"), F.struct(F.col("_status").alias("status"))).alias("_set"),
    )
    keys, more = ["container_number"], F.lit(False)
    if busy:
        in_range = F.when(F.col("container_number").isin(*busy), ordering.bucket_of(F.col("seq"), width))
        rows = rows.withColumn("_range", in_range)
        starts = _range_starts(rows.where(F.col("container_number").isin(*busy)))
        rows = rows.unionByName(starts, allowMissingColumns=True)
        keys.append("_range")
    order = Window.partitionBy(*keys).orderBy("seq")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = lambda name: F.last(name, ignorenulls=True).over(earlier)
    if busy:
        more = F.coalesce(F.max("_more").over(whole), F.lit(False))
    rows = rows.select(
        *OUTCOME_COLUMNS, "reasons", "valid",
        F.coalesce(F.first("_first", ignorenulls=True).over(earlier), "_first").alias("_first"),
        F.coalesce("_gate", before("_gate")).alias("_gate"),
        "_move", before("_move").alias("_moved"),
        F.coalesce("_set", before("_set")).alias("_set"),
        ((F.col("seq") == F.max("seq").over(whole)) & ~more).alias("_is_last"),
        F.coalesce(F.lag("seq").over(order) == F.col("seq"), F.lit(False)).alias("_is_copy"),
    ).where(~F.col("_is_copy") & (F.col("_is_last") | ~F.col("kind").eqNullSafe(PRIOR)))

    kind, gated = F.col("kind"), F.col("_first").isNotNull()
    last = F.coalesce("_move", "_moved")
    # A move before the first gate-in was refused, and so were all before it.
    held = lambda part: F.when(last["seq"] >= F.col("_first.seq"), last[f"to_{part}"]).alias(f"current_{part}")
    state = F.struct(
        "container_number", "_first.iso_type_code", "_first.size_feet", "_set.status",
        *map(held, ("block", "row", "bay", "tier")), "_gate.port_key", "_gate.terminal_key",
        F.lit(None).cast("int").alias("vessel_key"), "_first.carrier_key", "_first.is_hazardous", "_first.is_reefer",
        "_first.cargo_value_usd", "_first.created_at",
    )
    place = position(*[F.col(f"_moved.to_{part}") for part in ("block", "row", "bay", "tier")])
    return rows.select(
        *OUTCOME_COLUMNS, "reasons",
        (kind.isin(MOVE, EVENT) & ~gated).alias("not_gated_in"),
        (F.col("valid") & ((kind == GATE_IN) | gated)).alias("accepted"),
        F.col("_gate.terminal_key").alias("terminal_at"),
        F.when(F.col("_moved.seq") >= F.col("_first.seq"), place).alias("placed_before"),
        F.when(F.col("_is_last") & gated, state).alias("state"),
    )


def event_log(folded: DataFrame) -> DataFrame:
    """container_event_log: the audit row of every accepted command."""
    kind = F.col("kind")
    target = position(F.col("to_block"), F.col("to_row"), F.col("to_bay"), F.col("to_tier"))
    return folded.where(F.col("accepted")).select(
        F.col("seq").alias("event_id"),
        "container_number",
        F.when(kind != GATE_IN, F.col("port_call_id")).alias("port_call_id"),
        F.when(kind == GATE_IN, F.lit("gate-in")).when(kind == MOVE, F.lit("shift")).otherwise(F.col("event_type"))
        .alias("event_type"),
        F.when(kind == MOVE, F.col("placed_before")).when(kind == EVENT, F.col("from_position")).alias("from_position"),
        F.when(kind == MOVE, target).when(kind == EVENT, F.col("to_position")).alias("to_position"),
        "operator",
        F.when(kind == EVENT, F.col("event_timestamp")).otherwise(F.col("received_at")).alias("event_timestamp"),
        F.col("received_at").alias("created_at"),
        F.col("terminal_at").alias("terminal_key"),
    )


def rejected(folded: DataFrame) -> DataFrame:
    """rejected_commands: every command not accepted, with its sorted distinct reasons."""
    reasons = F.array_sort(F.array_distinct(F.concat(
        F.col("reasons"), F.when(F.col("not_gated_in"), F.array(F.lit("not_gated_in"))).otherwise(F.array())
    )))
    return folded.where(~F.col("accepted")).select("seq", "kind", "container_number", reasons.alias("reasons"))


def moves(folded: DataFrame) -> DataFrame:
    """move_containers: every accepted move with the position it leaves and the one it takes."""
    return folded.where(F.col("accepted") & (F.col("kind") == MOVE)).select(
        "seq", "container_number", F.col("terminal_at").alias("terminal_key"), "to_block", "to_row", "to_bay",
        "to_tier", F.col("placed_before").alias("from_position"),
        position(F.col("to_block"), F.col("to_row"), F.col("to_bay"), F.col("to_tier")).alias("to_position"),
        F.col("received_at").alias("move_time"),
    )


def events(folded: DataFrame) -> DataFrame:
    """record_events: every accepted lifecycle event with the status it sets."""
    return folded.where(F.col("accepted") & (F.col("kind") == EVENT)).select(
        "seq", "container_number", "event_type", "event_timestamp",
        F.try_element_at(_map(EVENT_STATUS), F.col("event_type")).alias("status_after"),
        (F.col("event_timestamp") < F.col("received_at")).alias("is_back_dated"),
    )


def gate_in_upsert(validated: DataFrame) -> DataFrame:
    """Gate-ins alone: insert new containers; for known ones change only status, port and terminal."""
    gates = validated.where(F.col("valid") & (F.col("kind") == GATE_IN))
    seq = F.col("seq")
    first = F.struct(
        "iso_type_code", "size_feet", "carrier_key",
        F.coalesce(F.col("is_hazardous"), F.lit(False)).alias("is_hazardous"),
        F.coalesce(F.col("is_reefer"), F.lit(False)).alias("is_reefer"),
        F.coalesce(F.col("cargo_value_usd"), F.lit(0).cast("decimal(15,2)")).alias("cargo_value_usd"),
        F.col("received_at").alias("created_at"),
    )
    agg = gates.groupBy("container_number").agg(
        F.min_by(first, seq).alias("f"),
        F.max_by(F.struct("port_key", "terminal_key"), seq).alias("l"),
        F.count_distinct(seq).alias("gate_in_count"),
    )
    return agg.select(
        "container_number", "f.iso_type_code", "f.size_feet", F.lit("on-terminal").alias("status"),
        "l.port_key", "l.terminal_key", "f.carrier_key", "f.is_hazardous", "f.is_reefer", "f.cargo_value_usd",
        "f.created_at", "gate_in_count",
    )


def lookup_containers(state: DataFrame, numbers: DataFrame) -> DataFrame:
    """Master rows for requested numbers (upper-cased, not trimmed); repeated requests count once."""
    requested = numbers.select(F.upper(F.col(numbers.columns[0])).alias("container_number")).distinct()
    return state.join(requested, "container_number", "left_semi")


def event_history(log: DataFrame, limit: int = 50, numbers: DataFrame | None = None) -> DataFrame:
    """The newest ``limit`` audit rows per container by event time (ties: newer event id first).

    ``numbers`` (first column, upper-cased) restricts the history to the requested containers;
    unknown numbers give no rows. A row_number filter over a window: Spark plans it with a per-task
    group limit before the shuffle, so a container with a huge history ships at most ``limit`` rows
    per task.
    """
    if numbers is not None:
        requested = numbers.select(F.upper(F.col(numbers.columns[0])).alias("container_number")).distinct()
        log = log.join(requested, "container_number", "left_semi")
    newest = Window.partitionBy("container_number").orderBy(F.desc("event_timestamp"), F.desc("event_id"))
    return (
        log.withColumn("rank_in_history", F.row_number().over(newest))
        .where(F.col("rank_in_history") <= limit)
        .select("event_id", "container_number", "event_type", "from_position", "to_position", "operator",
                "event_timestamp", "port_call_id", "created_at", "rank_in_history")
    )


def active_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.where(F.coalesce(F.col("is_active"), F.lit(True)))


def occupancy_from_counts(blocks: DataFrame, counts: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Join per (terminal, block code) container counts to active blocks; capacity and percentage."""
    keys = ["terminal_key", "block_code", *(extra_keys or [])]
    capacity = (F.col("row_count") * F.col("bay_count") * F.col("tier_count")).cast("int")
    occupied = F.coalesce(F.col("occupied"), F.lit(0)).cast("bigint")
    return blocks.join(counts, keys, "left").select(
        *(extra_keys or []), "yard_block_id", "terminal_key", "block_code", "block_type", "row_count", "bay_count",
        "tier_count", capacity.alias("capacity"), occupied.alias("occupied"),
        F.when(capacity != 0, pct(occupied, capacity, 1, precision=10)).alias("occupancy_pct"),
    )


def yard_occupancy_from_counts(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Occupancy of active blocks from container counts per (terminal_key, block_code)."""
    return occupancy_from_counts(active_blocks(blocks), counts.where(F.col("occupied") != 0))


def yard_occupancy(blocks: DataFrame, state: DataFrame, terminal_key: int | None = None) -> DataFrame:
    """Occupancy of every active block: containers standing in it over rows × bays × tiers."""
    counts = (
        state.where(F.col("current_block").isNotNull() & ~F.col("status").isin(*GONE_STATUSES))
        .groupBy("terminal_key", F.col("current_block").alias("block_code"))
        .agg(F.count(F.lit(1)).alias("occupied"))
    )
    active = active_blocks(blocks)
    if terminal_key is not None:
        active = active.where(F.col("terminal_key") == terminal_key)
    return occupancy_from_counts(active, counts)


def placement_violations(state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Containers in the yard in the wrong block type, outside the block grid, or in an unknown block."""
    block = blocks.groupBy("terminal_key", F.col("block_code").alias("current_block")).agg(
        F.min_by(F.struct("yard_block_id", "block_type", "row_count", "bay_count", "tier_count"),
                 F.col("yard_block_id")).alias("b")
    )
    standing = state.where(F.col("current_block").isNotNull() & ~F.col("status").isin(*GONE_STATUSES))
    joined = standing.join(block, ["terminal_key", "current_block"], "left")
    known = F.col("b").isNotNull()
    reasons = F.array_compact(F.array(
        F.when(~known, F.lit("unknown_block")),
        F.when(known & F.col("is_reefer") & (F.col("b.block_type") != "reefer"), F.lit("reefer_not_in_reefer_block")),
        F.when(known & F.col("is_hazardous") & (F.col("b.block_type") != "hazmat"),
               F.lit("hazardous_not_in_hazmat_block")),
        F.when(known & ((F.col("current_row") > F.col("b.row_count")) | (F.col("current_bay") > F.col("b.bay_count"))
                        | (F.col("current_tier") > F.col("b.tier_count"))), F.lit("outside_grid")),
    ))
    return joined.select(
        "container_number", F.explode(reasons).alias("reason"), "terminal_key", "current_block",
        F.col("b.yard_block_id").alias("yard_block_id"),
    )


def distinct_containers_approx(log: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct containers per terminal and UTC day of the audit log (HyperLogLog++)."""
    return log.groupBy("terminal_key", utc_day(F.col("created_at")).alias("day")).agg(
        F.approx_count_distinct("container_number", relative_sd).alias("approx_containers")
    )


def repair_numbers(cmds: DataFrame) -> DataFrame:
    """Commands with mistyped container numbers repaired where only one number can be meant.

    A number without 11 characters loses the spaces around it. If 10 characters are left, it takes the one
    11-character number of the log that begins with them. Other numbers stay as given.
    """
    given, meant = F.upper("container_number"), F.trim(F.upper("container_number"))
    right = F.coalesce(F.length(given) == 11, F.lit(False))
    mistyped = cmds.where(~right).select("container_number", meant.alias("_meant")).distinct()
    whole = cmds.select(meant.alias("_number")).where(F.length("_number") == 11).distinct()
    only = whole.groupBy(F.substring("_number", 1, 10).alias("_meant")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_number").alias("_only")).where("_n = 1")
    repaired = mistyped.join(only, "_meant", "left").select(
        "container_number", F.when(F.length("_meant") == 11, F.col("_meant")).otherwise(F.col("_only")).alias("_repaired"))
    fixed = cmds.where(~right).join(repaired, "container_number", "left").withColumn(
        "container_number", F.coalesce("_repaired", "container_number"))
    return cmds.where(right).unionByName(fixed.select(*cmds.columns))
