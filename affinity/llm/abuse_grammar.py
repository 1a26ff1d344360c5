"""A weighted finite-state grammar for detecting abusive clauses.

Tokens are mapped to word classes. Five small transducers each weight one signal: reported speech, negation,
threatening use of a harm word, repeated or intensified insults, and whether a person is targeted. They are
composed into one transition table that scores a text in a single pass.

A clause's raw score (``Clause.force``) is the sum of each offensive word's strength times its arc weight,
multiplied by the weight of the arc that ends the clause. A raw score ``f`` maps to the probability ``1 - exp(-f)``.
"""

import math
from collections import deque
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import ahocorasick
import regex

from affinity.llm.transducers import Transducer

# This pattern behaves the same in Java and the ``regex`` module, so fitting and scoring tokenize identically.
WORD_PATTERN = r"[\p{L}\p{M}]+(?:'[\p{L}\p{M}]+)*"
# A term ending in this wildcard matches by prefix; the prefix must have one of these lengths.
STEM_MARK, STEM_LENGTHS = "*", (4, 5, 6, 7)

SYMBOLS = "word insult harm threat intent boost target speaker negation report pause stop".split()
(
    WORD,
    INSULT,
    HARM,
    THREAT,
    INTENT,
    BOOST,
    TARGET,
    SPEAKER,
    NEGATION,
    REPORT,
    PAUSE,
    STOP,
) = SYMBOLS

# Closed word classes. Each entry has one line of English and one of German, French and Spanish.
_CLASS_WORDS = {
    HARM: """kill murder shoot stab strangle hurt beat punch burn hang rape destroy die
        töte töten umbringen tuer crever matar mataré""",
    INTENT: """will i'll we'll you'll gonna going shall should must hope deserve deserves go
        werde sollst vais vas voy""",
    BOOST: """complete total utter absolute such damn bloody fucking
        verdammter espèce maldito""",
    TARGET: """you you're your yourself yourselves he's she's they're him her them
        du dich dir tu toi vous tú eres usted""",
    SPEAKER: """i i'm i've we
        ich wir je nous yo""",
    NEGATION: """not never no nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't ain't
        nicht kein keine niemals pas jamais nunca""",
    REPORT: """said says wrote writes called calls shouted yelled posted tweeted claimed quoted testified
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    PAUSE: """, ; but because however
        aber sondern mais pero sino""",
}
WORD_CLASSES = {
    word: symbol for symbol, words in _CLASS_WORDS.items() for word in words.split()
}

# Common insults, grouped by prior probability of abuse. The mild ones also have harmless uses.
_STRONG_INSULTS = """idiot idiots moron morons imbecile cretin asshole bastard bitch dumbass dickhead scumbag
    arschloch vollidiot dummkopf connard salaud imbécile crétin idiota imbécil gilipollas"""
_MILD_INSULTS = """stupid dumb ugly pathetic worthless useless disgusting filthy loser fool jerk clown freak creep
    scum trash garbage pig vermin dumm stupide estúpido"""
SEED_INSULTS = dict.fromkeys(_STRONG_INSULTS.split(), 0.5) | dict.fromkeys(
    _MILD_INSULTS.split(), 0.1
)

_SENTENCE_MARKS = ".!?\n"
_SENTENCE = regex.compile(f"[^{_SENTENCE_MARKS}]+")
_TOKEN = regex.compile(f"{WORD_PATTERN}|[,;]")

# Number of words for which a negation, intent or target stays in scope.
_CONTEXT_WINDOW = 3
_REPORTED = 0.02
_NEGATED = 0.02
_HEAPED = 1.5
_AIMED = 5.0
_IDLE_THREAT = 0.1
_HARM_STRENGTH = 0.4
# Cap per-word probability so that no single word is conclusive.
_MAX_WORD_PROBABILITY = 0.9
# Sliding window for summing clause scores, so that weak matches scattered over a long text do not accumulate.
_PASSAGE_CLAUSES, _PASSAGE_CHARACTERS = 3, 1200


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that downweights the rest of a sentence after a reporting verb, except in the first person."""

    def transition(state: str, symbol: str) -> tuple[str, str, float]:
        if state == "reported" and symbol != STOP:
            return state, symbol, _REPORTED if symbol in (INSULT, HARM) else 1.0
        if symbol == REPORT and state != "own":
            return "reported", symbol, 1.0
        return "own" if symbol == SPEAKER else "direct", symbol, 1.0

    return Transducer.of(SYMBOLS, "direct", transition)


def build_negation_transducer() -> Transducer:
    """Build a transducer that downweights offensive words shortly after a negation in the same clause."""

    def transition(window: int, symbol: str) -> tuple[int, str, float]:
        if symbol in (INSULT, HARM):
            return window, symbol, _NEGATED if window else 1.0
        return (
            (
                _CONTEXT_WINDOW
                if symbol == NEGATION
                else 0 if symbol in (PAUSE, STOP) else max(window - 1, 0)
            ),
            symbol,
            1.0,
        )

    return Transducer.of(SYMBOLS, 0, transition)


def build_threat_transducer() -> Transducer:
    """Build a transducer that relabels each harm word as a threat or a neutral word.

    A harm word is a threat if it follows an intent word or opens a clause as an imperative.
    """

    def transition(window: int, symbol: str) -> tuple[int, str, float]:
        if symbol == HARM:
            return (0, THREAT, 1.0) if window else (0, WORD, 0.0)
        return (
            (
                _CONTEXT_WINDOW
                if symbol == INTENT
                else 1 if symbol in (PAUSE, STOP) else max(window - 1, 0)
            ),
            symbol,
            1.0,
        )

    return Transducer.of(SYMBOLS, 1, transition)


def build_insult_transducer() -> Transducer:
    """Build a transducer that upweights an insult following an intensifier or another insult."""

    def transition(is_boosted: bool, symbol: str) -> tuple[bool, str, float]:
        return (
            symbol in (INSULT, BOOST),
            symbol,
            _HEAPED if is_boosted and symbol == INSULT else 1.0,
        )

    return Transducer.of(SYMBOLS, False, transition)


class _TargetState(NamedTuple):
    offence: str = WORD
    aimed: bool = False
    target_reach: int = 0
    threat_reach: int = 0


def build_target_transducer() -> Transducer:
    """Build a transducer that emits the offence type at the end of a clause, upweighted if a target is nearby.

    Untargeted threats, such as "this will kill the process", are downweighted. Insults count even without a target.
    """

    def transition(state: _TargetState, symbol: str) -> tuple[_TargetState, str, float]:
        if symbol in (PAUSE, STOP):
            return (
                _TargetState(),
                state.offence,
                (
                    _AIMED
                    if state.aimed
                    else _IDLE_THREAT if state.offence == THREAT else 1.0
                ),
            )
        is_offensive = symbol in (INSULT, THREAT)
        if (symbol == TARGET and state.threat_reach) or (
            symbol == THREAT and state.aimed
        ):
            state = _TargetState(THREAT, aimed=True)
        elif is_offensive and state.target_reach:
            state = _TargetState(symbol, aimed=True)
        elif not state.aimed:
            state = _TargetState(
                offence=(
                    symbol
                    if is_offensive and state.offence != INSULT
                    else state.offence
                ),
                target_reach=(
                    _CONTEXT_WINDOW + 1
                    if symbol == TARGET
                    else max(state.target_reach - 1, 0)
                ),
                threat_reach=(
                    _CONTEXT_WINDOW
                    if symbol == THREAT
                    else max(state.threat_reach - 1, 0)
                ),
            )
        return state, symbol, 1.0

    return Transducer.of(SYMBOLS, _TargetState(), transition)


def build_cascade() -> list[Transducer]:
    return [
        build_reported_speech_transducer(),
        build_negation_transducer(),
        build_threat_transducer(),
        build_insult_transducer(),
        build_target_transducer(),
    ]


class Clause(NamedTuple):
    force: float
    kind: str
    words: str
    sentence_start: int


class Scorer:
    """Scores text using the composed grammar and a lexicon mapping each insult or stem to a probability of abuse."""

    def __init__(self, lexicon: Mapping[str, float] = SEED_INSULTS):
        self._grammar = reduce(Transducer.then, build_cascade())
        self._strengths = {
            term: -math.log1p(-min(prob, _MAX_WORD_PROBABILITY))
            for term, prob in lexicon.items()
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in [*lexicon, *_CLASS_WORDS[HARM].split()]:
            self._triggers.add_word(term.removesuffix(STEM_MARK))
        self._triggers.make_automaton()

    def judge(self, text: str) -> dict[str, float | str | None]:
        """Return the highest passage ``score`` (0 to 1), with the ``kind`` and text of that passage's top ``clause``."""
        window = deque(maxlen=_PASSAGE_CLAUSES)
        max_score = 0.0
        top_clause = None
        for clause in self.clauses(text):
            window.append(clause)
            passage = [
                other
                for other in window
                if clause.sentence_start - other.sentence_start <= _PASSAGE_CHARACTERS
            ]
            if (passage_score := sum(other.force for other in passage)) > max_score:
                max_score = passage_score
                top_clause = max(passage)
        return {
            "score": 1 - math.exp(-max_score),
            "kind": top_clause and top_clause.kind,
            "clause": top_clause and top_clause.words,
        }

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield all matching clauses. State resets per sentence, so sentences without a trigger term are skipped."""
        text = text.lower().replace("’", "'")
        if self._is_triggered(text):
            for sentence in _SENTENCE.finditer(text):
                if self._is_triggered(sentence[0]):
                    yield from self._parse(
                        _TOKEN.findall(sentence[0]), sentence.start()
                    )

    def _is_triggered(self, text: str) -> bool:
        return any(self._triggers.iter(text))

    def _parse(self, tokens: list[str], sentence_start: int) -> Iterator[Clause]:
        symbols, strengths = zip(*map(self._read, tokens), (STOP, 0.0))
        raw_score, start = 0.0, 0
        for index, (output, weight) in enumerate(self._grammar.run(symbols)):
            if symbols[index] not in (PAUSE, STOP):
                raw_score += weight * strengths[index]
                continue
            if raw_score:
                yield Clause(
                    raw_score * weight,
                    output,
                    " ".join(tokens[start:index]),
                    sentence_start,
                )
            raw_score, start = 0.0, index + 1

    def _read(self, word: str) -> tuple[str, float]:
        if symbol := WORD_CLASSES.get(word):
            return symbol, _HARM_STRENGTH if symbol == HARM else 0.0
        for term in (
            word,
            *(
                word[:length] + STEM_MARK
                for length in STEM_LENGTHS
                if length <= len(word)
            ),
        ):
            if term in self._strengths:
                return INSULT, self._strengths[term]
        return WORD, 0.0
