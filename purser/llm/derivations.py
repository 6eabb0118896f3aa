"""Task-local solver for conversation repair, using Knuth's (1977) agenda algorithm for minimum-cost derivations.

An item (position, state) means that the steps before that position can be edited to leave the conversation in that
state. A transition takes one step from one state to another. Combining an item with a transition sums their costs and
concatenates their audit strings, and results are ordered by cost, then audit. This is a superior function in Knuth's
sense: it is monotone and never less than its input item. So the first derivation of an item popped from the priority
queue is optimal.

A step is either a single turn or a segment of turns whose minimum-cost derivations serve as its transitions.
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

# Conversation states: the initial state, one for each most recent speaker, and the terminal state.
OPENING, SYSTEM, USER, ASSISTANT, CLOSED = range(5)


class Transition(NamedTuple):
    """A weighted state transition. If `advance` is false, it does not consume the current step."""

    entry: int
    exit: int
    cost: int
    audit: str
    advance: bool = True


Step = Mapping[int, Sequence[Transition]]


def build_step(transitions: Iterable[Transition]) -> Step:
    """Group transitions by entry state."""
    step = {state: [] for state in range(CLOSED + 1)}
    for transition in transitions:
        step[transition.entry].append(transition)
    return step


def min_cost_derivations(
    steps: Sequence[Step], entry: int
) -> Iterator[tuple[int, Transition]]:
    """Yield each item reachable from `entry` in cost order, as its position and one transition with all its edits."""
    heap, visited = [(0, "", 0, entry)], set()
    while heap:
        cost, audit, position, state = heapq.heappop(heap)
        if (position, state) in visited:
            continue
        visited.add((position, state))
        yield position, Transition(entry, state, cost, audit)
        for transition in steps[position][state] if position < len(steps) else ():
            if (position + transition.advance, transition.exit) not in visited:
                heapq.heappush(
                    heap,
                    (
                        cost + transition.cost,
                        audit + transition.audit,
                        position + transition.advance,
                        transition.exit,
                    ),
                )


def min_cost_path(
    steps: Sequence[Step], entry: int, exit: int
) -> Iterator[tuple[int, Transition]]:
    """Search until the goal item is reached, then yield (position, transition) along its minimum-cost derivation."""
    goals = (
        transition
        for position, transition in min_cost_derivations(steps, entry)
        if (position, transition.exit) == (len(steps), exit)
    )
    audit, audit_offset, position, state = next(goals).audit, 0, 0, entry
    while position < len(steps):
        transition = next(
            transition
            for transition in steps[position][state]
            if audit.startswith(transition.audit, audit_offset)
        )
        yield position, transition
        audit_offset, position, state = (
            audit_offset + len(transition.audit),
            position + transition.advance,
            transition.exit,
        )


def summary(steps: Sequence[Step], final_step: Step | None = None) -> list[Transition]:
    """Return the minimum-cost transition across all steps for each pair of states, and across `final_step` if given.

    Each audit string is replaced by one letter encoding its sort rank. No audit that can be continued is a prefix of
    another, so concatenated ranks sort the same way as the original audits, and the size of a summary is independent
    of the number of steps.
    """
    all_steps = [*steps, final_step] if final_step else steps
    derivations = (
        item
        for entry in range(CLOSED)
        for item in min_cost_derivations(all_steps, entry)
    )
    complete = sorted(
        (transition for position, transition in derivations if position >= len(steps)),
        key=lambda transition: transition.audit,
    )
    return [
        transition._replace(audit=chr(ord("a") + rank))
        for rank, transition in enumerate(complete)
    ]
