"""Cheapest edits that give a conversation a valid order of roles.

Valid is nothing at all, or an optional system turn and then one or more pairs of user and
assistant. Turns are known here by codes: the role (``s``, ``u``, ``a`` or other) and the
turn's fault. Costs are vectors with one entry per state of the pattern, from a row on
backwards: what the rest costs if the rows before it led to that state.
"""

from __future__ import annotations

ROLES = "sua"  # other roles have code 3
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)

DELETE, ROLE, INSERT, UNFINISHED = 4, 3, 3, 3

# States: at the start, after a system turn, after a user turn, after an assistant turn.
START = 0
_AFTER = (1, 2, 3)  # state that a kept turn of each role leads to
_NEXT = (2, 2, 3, 2)  # state that the user or assistant turn due in each state leads to
_NEVER = 1 << 60

Costs = tuple[int, int, int, int]


def code(role: str, fault: int) -> int:
    return (ROLES.find(role[:1]) % 4 if role else 3) + 4 * fault


def _keeps(state: int, role: int) -> bool:
    return role < 3 and (_AFTER[role] == _NEXT[state] or (state == START and role == 0))


def _with_inserts(c: Costs) -> Costs:
    user, assistant = min(c[2], INSERT + c[3]), min(c[3], INSERT + c[2])
    return min(c[0], INSERT + user), min(c[1], INSERT + user), user, assistant


END: Costs = _with_inserts((0, _NEVER, _NEVER, 0))
UNITS = [tuple(0 if i == k else _NEVER for i in range(4)) for k in range(4)]


def costs_before(turn: int, after: Costs) -> Costs:
    """The costs before a turn from those after it."""
    fault, role = divmod(turn, 4)
    found = [DELETE + c for c in after]
    if fault < DUPLICATE:
        extra = UNFINISHED * fault
        for state in range(4):
            kept = after[_AFTER[role]] if _keeps(state, role) else ROLE + after[_NEXT[state]]
            found[state] = min(found[state], extra + kept)
    return _with_inserts(tuple(found))


def through(turns: bytes) -> list[Costs]:
    """For each state after ``turns`` the costs of reaching it from each state before them."""
    found = []
    for costs in UNITS:
        for turn in reversed(turns):
            costs = costs_before(turn, costs)
        found.append(costs)
    return found


def checkpoints(blocks: list[list[Costs]]) -> list[Costs]:
    """Costs after each block of a conversation, from ``through`` of its blocks."""
    found = [END]
    for block in reversed(blocks[1:]):
        after = found[-1]
        found.append(tuple(min(after[k] + block[k][state] for k in range(4)) for state in range(4)))
    return found[::-1]


def edits(turns: bytes, state: int, after: Costs, last: bool = True) -> tuple[str, int]:
    """The cheapest edits of ``turns``, of equally cheap ones the first in ASCII order, and
    the state that they lead to. ``after`` are the costs at the checkpoint behind the block;
    only the ``last`` block of a conversation inserts turns at its end."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    found = []
    for turn in turns:
        here, then = costs.pop(), costs[-1]
        fault, role = divmod(turn, 4)
        extra = UNFINISHED * fault
        while True:
            rest = here[state]
            if DELETE + then[state] == rest:
                found.append("D")
            elif INSERT + here[_NEXT[state]] == rest:
                found.append("I")
                state = _NEXT[state]
                continue
            elif _keeps(state, role) and extra + then[_AFTER[role]] == rest:
                found.append("K")
                state = _AFTER[role]
            else:
                found.append("R")
                state = _NEXT[state]
            break
    while last and after[state]:
        found.append("I")
        state = _NEXT[state]
    return "".join(found), state


def apply(audit: str, state: int, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    """Roles and texts after the edits of ``audit``, begun in ``state``."""
    new_roles, new_texts, at = [], [], 0
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        if edit == "K":
            role = roles[at]
            state = _AFTER[ROLES.index(role[0])]
        else:
            state = _NEXT[state]
            role = "user" if state == 2 else "assistant"
        new_roles.append(role)
        new_texts.append("" if edit == "I" else texts[at])
        at += edit != "I"
    return new_roles, new_texts
