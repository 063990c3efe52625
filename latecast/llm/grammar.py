"""Weighted finite-state grammar for scoring abusive clauses, composed from five small transducers."""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

from latecast.session import ship_to_executors

ship_to_executors(__name__)


class Symbol(IntEnum):
    # Input symbols, assigned to tokens.
    WORD = 0
    END = 1
    PAUSE = 2
    QUOTE = 3
    INSULT = 4
    VIOLENCE = 5
    INTENT = 6
    TARGET = 7
    NEGATION = 8
    # A negation that may also follow what it negates: 'ich töte dich nicht'.
    LATE_NEGATION = 9
    # A target that may also precede its verb: 'je vais te tuer'.
    OBJECT = 10
    # A violent verb and its target in one word: 'matarte'.
    ATTACK = 11
    REPORT = 12
    # Symbols emitted only by transducers.
    DENIED_INSULT = 13
    MENTION = 14
    ABUSE = 15
    THREAT = 16


MATCH_SYMBOLS = (Symbol.MENTION, Symbol.ABUSE, Symbol.THREAT)
# A clause without one of these cannot match.
TRIGGER_SYMBOLS = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.ATTACK)

NEGATION_WINDOW = 3
VICTIM_WINDOW = 3


class Arc(NamedTuple):
    state: Hashable
    output: Symbol
    weight: float = 1.0


# A transducer maps a state and an input symbol to an arc. Its initial state is None, and END resets it.
Transducer = Callable[[Hashable, Symbol], Arc]


def negation(words_left: int | None, symbol: Symbol) -> Arc:
    """Negate insults and violent verbs within `NEGATION_WINDOW` words after a negation, not counting objects."""
    if symbol in (Symbol.NEGATION, Symbol.LATE_NEGATION):
        return Arc(NEGATION_WINDOW, symbol)
    if not words_left or symbol in (Symbol.END, Symbol.PAUSE):
        return Arc(None, symbol)
    if symbol == Symbol.OBJECT:
        return Arc(words_left, symbol)
    negated = {
        Symbol.INSULT: Symbol.DENIED_INSULT,
        Symbol.VIOLENCE: Symbol.WORD,
        Symbol.ATTACK: Symbol.WORD,
    }
    return Arc(words_left - 1 or None, negated.get(symbol, symbol))


def threat(state: tuple[bool, Symbol | None, int] | None, symbol: Symbol) -> Arc:
    """Emit THREAT for a violent verb closely followed by a target, with a higher weight after a stated intent.

    An object may also closely precede the verb. A late negation immediately after a threat cancels it.
    """
    has_intent, pending, words_left = state or (False, None, 0)
    if symbol == Symbol.END:
        return Arc(None, symbol)
    weight = 4.0 if has_intent else 2.0
    output = Symbol.TARGET if symbol == Symbol.OBJECT else symbol
    if pending == Symbol.THREAT:
        return (
            Arc(None, Symbol.THREAT, -weight)
            if symbol == Symbol.LATE_NEGATION
            else threat(None, symbol)
        )
    verb_first = pending == Symbol.VIOLENCE and output == Symbol.TARGET
    object_first = pending == Symbol.OBJECT and symbol == Symbol.VIOLENCE
    if verb_first or object_first or symbol == Symbol.ATTACK:
        return Arc((has_intent, Symbol.THREAT, 0), Symbol.THREAT, weight)
    if symbol in (Symbol.VIOLENCE, Symbol.OBJECT):
        return Arc((has_intent, symbol, VICTIM_WINDOW), output)
    words_left = 0 if symbol == Symbol.PAUSE else max(words_left - 1, 0)
    return Arc(
        (
            has_intent or symbol == Symbol.INTENT,
            pending if words_left else None,
            words_left,
        ),
        output,
    )


def insult(just_insulted: bool | None, symbol: Symbol) -> Arc:
    """Emit ABUSE for an insult, weighted higher directly after another, and MENTION for a negated insult."""
    if symbol == Symbol.INSULT:
        return Arc(True, Symbol.ABUSE, 1.25 if just_insulted else 1.0)
    return (
        Arc(None, Symbol.MENTION, 0.2)
        if symbol == Symbol.DENIED_INSULT
        else Arc(None, symbol)
    )


def target(seen: Symbol | None, symbol: Symbol) -> Arc:
    """Double the weight of abuse when a target appears before or after it in the same clause."""
    if symbol == Symbol.END:
        return Arc(None, symbol)
    if symbol == Symbol.ABUSE:
        return Arc(seen or symbol, symbol, 2.0 if seen == Symbol.TARGET else 1.0)
    if symbol == Symbol.TARGET:
        return Arc(symbol, Symbol.ABUSE if seen == Symbol.ABUSE else symbol)
    return Arc(Symbol.TARGET if symbol == Symbol.THREAT else seen, symbol)


def reported_speech(opened_by: Symbol | None, symbol: Symbol) -> Arc:
    """Down-weight matches inside quotes or after a reporting verb, since they are someone else's words."""
    if symbol == Symbol.END or symbol == opened_by == Symbol.QUOTE:
        return Arc(None, symbol)
    if symbol == Symbol.QUOTE or (symbol == Symbol.REPORT and not opened_by):
        return Arc(symbol, symbol)
    return Arc(opened_by, symbol, 0.1 if opened_by and symbol in MATCH_SYMBOLS else 1.0)


CASCADE = (negation, threat, insult, target, reported_speech)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` to `second` and multiplies their weights."""

    def composed(states: tuple | None, symbol: Symbol) -> Arc:
        first_state, second_state = states or (None, None)
        inner = first(first_state, symbol)
        outer = second(second_state, inner.output)
        next_state = (
            None
            if inner.state is None and outer.state is None
            else (inner.state, outer.state)
        )
        return Arc(next_state, outer.output, inner.weight * outer.weight)

    return composed


class Grammar(NamedTuple):
    """Transition table of a composed cascade: `arcs[state][symbol]` is (next state, match weight or 0)."""

    arcs: list[list[tuple[int, float]]]

    @classmethod
    def of(cls, cascade: Iterable[Transducer] = CASCADE) -> "Grammar":
        transducer, states, arcs = reduce(compose, cascade), [None], []
        while len(arcs) < len(states):
            outgoing = [transducer(states[len(arcs)], symbol) for symbol in Symbol]
            states += [
                state
                for state in dict.fromkeys(arc.state for arc in outgoing)
                if state not in states
            ]
            arcs.append(
                [
                    (
                        states.index(arc.state),
                        arc.weight * (arc.output in MATCH_SYMBOLS),
                    )
                    for arc in outgoing
                ]
            )
        return cls(arcs)

    def weigh(self, symbols: Iterable[int], strengths: Iterable[float]) -> float:
        """Sum a clause's match weights, each scaled by the strength of the token that completes the match."""
        state, total = 0, 0.0
        for symbol, strength in zip(symbols, strengths):
            state, weight = self.arcs[state][symbol]
            total += weight * strength
        return total
