"""A grammar of abusive clauses, composed of five weighted finite-state transducers.

A clause is a sequence of word classes. The insult and threat transducers may rewrite a word as an
``ATTACK``. Negation and reported speech down-weight attacks in their scope. The target transducer
accepts paths with exactly one attack and up-weights targeted attacks. Weights are multiplied along
a path and summed across paths, so a clause's weight is the sum of its context-adjusted attacks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

OTHER = "other"
INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORTING = "reporting"
SPEAKER = "speaker"
CONTRAST = "contrast"
ATTACK = "attack"

WORD_CLASSES = (
    OTHER,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORTING,
    SPEAKER,
    CONTRAST,
)

# The scope, in words, of an intent, a negation and a target.
_INTENT_REACH = 3
_NEGATION_REACH = 4
_TARGET_REACH = 5

_THREAT_WEIGHT = 1.5
_NEGATED_WEIGHT = 0.05
_REPORTED_WEIGHT = 0.1
_AIMED_WEIGHT = 3.0

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer: a start state, a transition function and a final-weight function."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda _: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that the output of ``first`` is the input of ``second``."""

    def iter_arcs(state: tuple, symbol: str) -> Iterable[Arc]:
        for first_state, intermediate_symbol, first_weight in first.arcs(
            state[0], symbol
        ):
            for second_state, output_symbol, second_weight in second.arcs(
                state[1], intermediate_symbol
            ):
                yield (
                    first_state,
                    second_state,
                ), output_symbol, first_weight * second_weight

    def get_final_weight(state: tuple) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), iter_arcs, get_final_weight)


def _insult_arcs(state: None, symbol: str) -> Iterable[Arc]:
    yield state, symbol, 1.0
    if symbol == INSULT:
        yield state, ATTACK, 1.0


def _threat_arcs(reach: int, symbol: str) -> Iterable[Arc]:
    """Treat a violence term as an attack only within the scope of a preceding intent word."""
    yield (_INTENT_REACH if symbol == INTENT else max(reach - 1, 0)), symbol, 1.0
    if symbol == VIOLENCE and reach:
        yield 0, ATTACK, _THREAT_WEIGHT


def _negation_arcs(reach: int, symbol: str) -> Iterable[Arc]:
    next_reach = {NEGATION: _NEGATION_REACH, CONTRAST: 0}.get(symbol, max(reach - 1, 0))
    yield next_reach, symbol, _NEGATED_WEIGHT if symbol == ATTACK and reach else 1.0


def _reported_speech_arcs(voice: str, symbol: str) -> Iterable[Arc]:
    """Down-weight attacks after a reporting verb, unless the speaker is quoting themselves."""
    if voice == REPORTING:
        next_voice = OTHER if symbol == CONTRAST else REPORTING
    else:
        next_voice = (
            symbol
            if symbol == SPEAKER or (symbol, voice) == (REPORTING, OTHER)
            else OTHER
        )
    yield next_voice, symbol, (
        _REPORTED_WEIGHT if (symbol, voice) == (ATTACK, REPORTING) else 1.0
    )


def _target_arcs(state: tuple[bool, int], symbol: str) -> Iterable[Arc]:
    """Allow one attack per path and up-weight it if a target is in scope.

    The state tracks whether the attack has been seen, and the remaining scope of that attack or of
    a preceding target.
    """
    attack_seen, reach = state
    if symbol == ATTACK:
        if not attack_seen:
            yield (True, 0 if reach else _TARGET_REACH), symbol, (
                _AIMED_WEIGHT if reach else 1.0
            )
    elif symbol == TARGET and attack_seen:
        yield (True, 0), symbol, _AIMED_WEIGHT if reach else 1.0
    else:
        yield (
            attack_seen,
            _TARGET_REACH if symbol == TARGET else max(reach - 1, 0),
        ), symbol, 1.0


@dataclass(frozen=True)
class Grammar:
    """A transducer compiled to transition tables over its reachable states. State 0 is the start."""

    arcs: list[dict[str, list[tuple[int, float]]]]
    finals: list[float]

    @classmethod
    def of(cls, transducer: Transducer) -> Grammar:
        """Compile a transducer by breadth-first traversal from its start state."""
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        arcs = []

        def get_or_add_state_id(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        def get_outgoing_arcs(state: Hashable, symbol: str) -> list[tuple[int, float]]:
            return [
                (get_or_add_state_id(next_state), weight)
                for next_state, _, weight in transducer.arcs(state, symbol)
            ]

        for state in states:
            arcs.append(
                {symbol: get_outgoing_arcs(state, symbol) for symbol in WORD_CLASSES}
            )
        return cls(arcs, [transducer.final(state) for state in states])

    def weigh(self, clause: Iterable[tuple[str, float]]) -> float:
        """Sum the weights of all accepting paths, given each word's class and attack strength."""
        state_weights = {0: 1.0}
        for symbol, strength in clause:
            next_weights = defaultdict(float)
            for state, weight in state_weights.items():
                for next_state, arc_weight in self.arcs[state][symbol]:
                    # The attack is the arc from a non-accepting state to an accepting one.
                    is_attack = self.finals[next_state] and not self.finals[state]
                    next_weights[next_state] += (
                        weight * arc_weight * (strength if is_attack else 1)
                    )
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )


def build_abuse_grammar() -> Grammar:
    """Compose the five transducers and compile them into a grammar."""
    stages = [
        Transducer(None, _insult_arcs),
        Transducer(0, _threat_arcs),
        Transducer(0, _negation_arcs),
        Transducer(OTHER, _reported_speech_arcs),
        Transducer((False, 0), _target_arcs, final=lambda state: float(state[0])),
    ]
    return Grammar.of(reduce(compose, stages))
