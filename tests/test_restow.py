"""Restowing on small made-up yards: every rule of a plan, and a full search for the most it could place."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

from portwise.operators.restow import restow_plan, stack_check
from portwise.plans import publishing

STATE = ("container_number string, status string, terminal_key int, current_block string, current_row int, "
         "current_bay int, current_tier int, is_reefer boolean, is_hazardous boolean")
BLOCKS = ("yard_block_id long, terminal_key int, block_code string, block_type string, row_count int, bay_count int, "
          "tier_count int, is_active boolean")


def made_up_yard(draw, terminals):
    blocks, state = [], []
    for terminal in terminals:
        for k, kind in enumerate(["import", "export", "reefer", "hazmat", "empty", "reefer"]):
            blocks.append((10 * terminal + k, terminal, f"{kind[0].upper()}{k}", kind, draw.randint(1, 2), 1, draw.randint(0, 3),
                           draw.choice([True, None, True, False])))
        blocks.append((10 * terminal + 9, terminal, "I0", "import", 9, 9, 9, True))  # a repeated code with a larger id
        for k in range(draw.randint(0, 14)):
            place = (draw.choice(["I0", "E1", "R2", "H3", "X9"]), draw.randint(1, 3), 1, draw.randint(1, 3))
            if draw.random() < 0.1:
                place = (None,) * 4
            state.append((f"C{terminal}-{k}", draw.choice(["in-yard"] * 4 + ["departed"]), terminal, *place,
                          draw.random() < 0.3, draw.random() < 0.3))
    return state, blocks


def most_placed(free, containers):
    """Largest number of free slots, none hanging, that containers could fill: tries every choice."""
    for n in range(min(len(free), containers), 0, -1):
        for chosen in map(set, combinations(free, n)):
            if all((b, r, y, t) in chosen for b, r, y, z in chosen for t in range(1, z) if (b, r, y, t) in free):
                return n
    return 0


def test_plans_keep_every_rule_and_place_the_most(spark):
    draw = random.Random(12)
    state, blocks = made_up_yard(draw, range(1, 26))
    closed = {(t, "E1") for t in range(1, 26, 3)}
    plan = restow_plan(spark.createDataFrame(state, STATE).repartition(3), spark.createDataFrame(blocks, BLOCKS),
                       spark.createDataFrame(list(closed), "terminal_key int, block_code string")).collect()
    real = {}
    for b in sorted(blocks, reverse=True):
        real[b[1], b[2]] = b
    here = [s for s in state if s[3] and s[1] != "departed"]
    wrong = {}
    for number, _, terminal, block, row, bay, tier, reefer, hazardous in here:
        b = real.get((terminal, block))
        if not b or (reefer and b[3] != "reefer") or (hazardous and b[3] != "hazmat") or row > b[4] or bay > b[5] or tier > b[6]:
            wrong[number] = (terminal, None if reefer and hazardous else "reefer" if reefer else "hazmat" if hazardous else "dry")
    assert sorted(r.container_number for r in plan) == sorted(wrong)
    taken = {s[2:7] for s in here}
    free = defaultdict(list)
    for (terminal, code), b in real.items():
        use = {"import": "dry", "export": "dry"}.get(b[3], b[3])
        if b[7] is not False and (terminal, code) not in closed:
            free[terminal, use] += [(code, r, y, z) for r in range(1, b[4] + 1) for y in range(1, b[5] + 1)
                                    for z in range(1, b[6] + 1) if (terminal, code, r, y, z) not in taken]
    placed, targets = Counter(), set()
    for r in plan:
        if r.to_block is not None:
            target = (r.to_block, r.to_row, r.to_bay, r.to_tier)
            assert target in free[wrong[r.container_number]] and (r.terminal_key, *target) not in targets
            targets.add((r.terminal_key, *target))
            placed[wrong[r.container_number]] += 1
    for terminal, block, row, bay, tier in targets:
        assert all((terminal, block, row, bay, t) in taken | targets for t in range(1, tier))
    for group, n in Counter(wrong.values()).items():
        assert placed[group] == (most_placed(free[group], n) if group[1] else 0)


def test_stacks_equal_plain_counting(spark):
    draw = random.Random(4)
    state = [s for _ in range(1) for s in made_up_yard(draw, range(1, 20))[0]]
    here = [s for s in state if s[3] and s[1] != "departed"]
    found = {r.container_number: r for r in stack_check(spark.createDataFrame(state, STATE)).collect()}
    assert len(found) == len(here)
    for s in here:
        stack = [o[6] for o in here if o[2:6] == s[2:6]]
        row = found[s[0]]
        assert (row.terminal_key, row.position) == (s[2], ":".join(map(str, s[3:7])))
        assert (row.containers_above, row.same_slot) == (sum(t > s[6] for t in stack), stack.count(s[6]) - 1)
        assert row.empty_below == s[6] - 1 - len({t for t in stack if t < s[6]})


def test_plan_over_the_warehouse(spark, data_root):
    path = os.path.join(data_root, "odd")
    plan = publishing.restow_plan(spark, path).toPandas()
    assert len(plan) and plan.container_number.is_unique
    assert publishing.stack_check(spark, path).count() > 0
