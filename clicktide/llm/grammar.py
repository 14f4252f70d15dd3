"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each rewrite a stream of token classes and attach factors to some of their
arcs. They are composed into one transition table. A clause's weight is the product of the factors
along its path, so "you idiot", "you are not an idiot" and "she called him an idiot" score
differently despite containing the same insult. Arcs reference factors by name so that their values
can be learned.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum, IntFlag, auto
from functools import cache, reduce

NEGATION_WINDOW = 3
INTENT_WINDOW = 3


class Symbol(IntEnum):
    """Token classes. The last three are emitted only by transducers."""

    WORD = 0
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    END = auto()
    LINE_END = auto()
    ABUSE = auto()
    DENIED = auto()
    CITED = auto()


class Factor(IntFlag):
    """Flags for the grammar's weights. Each applies at most once per clause."""

    INSULT = auto()
    FURTHER_INSULT = auto()
    THREAT = auto()
    TARGET = auto()
    NEGATED = auto()
    REPORTED = auto()


Arc = tuple[Hashable, Symbol, int]

_CLAUSE_ENDS = (Symbol.END, Symbol.LINE_END)


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer.

    ``arc(state, symbol)`` returns the next state, the output symbol and the arc's factors.
    """

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which reads this transducer's output; their factors multiply."""

        def composed_arc(state: tuple, symbol: Symbol) -> Arc:
            next_state, intermediate, factors = self.arc(state[0], symbol)
            other_next_state, output, other_factors = other.arc(state[1], intermediate)
            return (next_state, other_next_state), output, factors | other_factors

        return Transducer((self.start, other.start), composed_arc)

    def table(self) -> list[list[tuple[int, int]]]:
        """Build the transition table, where ``table[state][symbol]`` is ``(next_state, factors)``.

        Reachable states are numbered from 0, which is the start state.
        """
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        for state in states:
            rows.append([])
            for symbol in Symbol:
                next_state, _, factors = self.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                rows[-1].append((state_ids[next_state], int(factors)))
        return rows


def _insult_transition(seen: bool, symbol: Symbol) -> Arc:
    """Tag insults as abuse, with an extra factor if the clause already contains one."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, Factor.FURTHER_INSULT if seen else Factor.INSULT
    return seen and symbol not in _CLAUSE_ENDS, symbol, 0


def _threat_transition(reach: int, symbol: Symbol) -> Arc:
    """Tag a harm verb as abuse only within ``INTENT_WINDOW`` tokens after an intent word."""
    if symbol == Symbol.HARM:
        return (0, Symbol.ABUSE, Factor.THREAT) if reach else (0, Symbol.WORD, 0)
    return (
        INTENT_WINDOW if symbol == Symbol.INTENT else _decrement_window(reach, symbol),
        symbol,
        0,
    )


def _target_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Flag a clause as targeted if it addresses or names a person before or after the abuse."""
    if symbol in _CLAUSE_ENDS:
        return (False, False), symbol, Factor.TARGET if all(state) else 0
    has_abuse, has_target = state
    return (
        (has_abuse or symbol == Symbol.ABUSE, has_target or symbol == Symbol.TARGET),
        symbol,
        0,
    )


def _negation_transition(state: tuple[int, bool | None], symbol: Symbol) -> Arc:
    """Tag abuse within the negation window as ``DENIED``.

    A clause is flagged as negated only if all of its abuse is negated.
    """
    reach, all_negated = state
    if symbol in _CLAUSE_ENDS:
        return (0, None), symbol, Factor.NEGATED if all_negated else 0
    if symbol == Symbol.ABUSE and reach:
        return (reach, all_negated is not False), Symbol.DENIED, 0
    if symbol == Symbol.ABUSE:
        return (0, False), symbol, 0
    reach = (
        NEGATION_WINDOW
        if symbol == Symbol.NEGATION
        else _decrement_window(reach, symbol)
    )
    return (reach, all_negated), symbol, 0


def _reported_speech_transition(
    state: tuple[bool, bool, bool | None], symbol: Symbol
) -> Arc:
    """Tag abuse inside quotes or after a reporting verb as ``CITED``.

    An unclosed quote ends at the end of its line.
    """
    in_quote, after_reporting_verb, all_cited = state
    if symbol in _CLAUSE_ENDS:
        next_state = in_quote and symbol == Symbol.END, False, None
        return next_state, symbol, Factor.REPORTED if all_cited else 0
    if symbol == Symbol.ABUSE and (in_quote or after_reporting_verb):
        return (in_quote, after_reporting_verb, all_cited is not False), Symbol.CITED, 0
    if symbol == Symbol.ABUSE:
        return (in_quote, after_reporting_verb, False), symbol, 0
    in_quote ^= symbol == Symbol.QUOTE
    return (
        (in_quote, after_reporting_verb or symbol == Symbol.REPORT, all_cited),
        symbol,
        0,
    )


def _decrement_window(reach: int, symbol: Symbol) -> int:
    return 0 if symbol in (Symbol.PAUSE, *_CLAUSE_ENDS) else max(reach - 1, 0)


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer((False, False), _target_transition),
    Transducer((0, None), _negation_transition),
    Transducer((False, False, None), _reported_speech_transition),
)


@cache
def _build_transition_table() -> list[list[tuple[int, int]]]:
    return reduce(Transducer.then, CASCADE).table()


def find_abusive_clauses(symbols: Sequence[Symbol]) -> Iterator[tuple[int, int, int]]:
    """Yield the start index, exclusive end index and factors of each matched clause."""
    table = _build_transition_table()
    state = 0
    start = 0
    factors = 0
    for index, symbol in enumerate([*symbols, Symbol.LINE_END]):
        state, arc_factors = table[state][symbol]
        factors |= arc_factors
        if symbol in _CLAUSE_ENDS:
            if factors:
                yield start, index, factors
            start, factors = index + 1, 0
