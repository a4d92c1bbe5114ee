"""Slow, pure-Python reference implementation used to verify the conversation repair operator."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

from postflow.llm.conversation_repair import EditCosts

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
ADDED_ROLES = ("user", "assistant")


def find_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns, faults, costs):
    """Return the minimum (cost, audit, lines), tracking the best plan for each valid prefix of role initials."""

    def extend_plans(plans, transitions):
        best_plans = {}
        for prefix, (cost, audit, lines) in plans.items():
            for edit, edit_cost, output_turns in transitions:
                next_prefix = prefix + "".join(
                    role[:1] or "?" for role, _ in output_turns
                )
                plan = (
                    cost + edit_cost,
                    audit + edit,
                    lines + [f"{role}:{text}" for role, text in output_turns],
                )
                if VALID_ROLE_PREFIX.fullmatch(next_prefix):
                    best_plans[next_prefix] = min(
                        plan, best_plans.get(next_prefix, plan)
                    )
        return best_plans

    role_sequences = [
        [],
        *([role] for role in ADDED_ROLES),
        list(ADDED_ROLES),
        list(reversed(ADDED_ROLES)),
    ]
    insertions = [
        ("I" * len(seq), costs.insert * len(seq), [(role, "") for role in seq])
        for seq in role_sequences
    ]
    plans = {"": (0, "", [])}
    for (_, role, text), fault in zip(turns, faults):
        keep_cost, edits = costs.truncated * (fault == "truncated"), [
            ("D", costs.delete, [])
        ]
        if fault in (None, "truncated"):
            edits.append(("K", keep_cost, [(role, text)]))
            edits += [
                ("R", keep_cost + costs.rerole, [(new_role, text)])
                for new_role in ADDED_ROLES
            ]
        plans = extend_plans(
            plans,
            [
                [a + b for a, b in zip(insertion, edit)]
                for insertion in insertions
                for edit in edits
            ],
        )
    return min(
        plan
        for initials, plan in extend_plans(plans, insertions).items()
        if VALID_ROLE_SEQUENCE.fullmatch(initials)
    )


def expected_audit_report(rows, conv_ids=(), costs=EditCosts()):
    """Yield the expected ``audit_report`` output for ``(conv_id, turn, role, text)`` rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
        turn_numbers = {turn[0] for turn in turns} - {None}
        faults = find_faults(turns)
        cost, audit, lines = find_min_cost_repair(turns, faults, costs)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
                for prev, curr in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )
