"""A pattern grammar for detecting abusive clauses, composed from five small weighted transducers.

Each accepting path tags one word of a clause as an insult or a threat, and is weighted by that
word's context. A clause's score is the sum of its path weights.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import ahocorasick

from farelens.llm.transducers import Arc, Transducer

# The words of each class in English, German, French and Spanish.
WORD_CLASSES = {
    "slur": """
        idiot idiots idiotic moron morons imbecile cretin stupid dumb fool loser losers pathetic
        worthless disgusting scum scumbag trash clown jerk bastard asshole bitch
        dummkopf trottel vollidiot arschloch abschaum versager
        imbécile crétin connard abruti ordure minable
        idiota imbécil estúpido estúpida gilipollas escoria""",
    "intensifier": "total complete utter absolute fucking damn bloody verdammter espèce maldito",
    "negation": """
        not no never nobody hardly isn aren wasn weren don doesn didn won wouldn ain
        nicht kein keine nie niemals pas jamais nunca""",
    "report": """
        said says wrote writes called calls claimed shouted yelled quoted reported
        sagte nannte schrieb dit écrit dijo llamó escribió""",
    "writer": "i we ich wir je j",
    "filler": "have ve had already just ai déjà",
    "quote": '" “ ” „ « »',
    "pause": ", but aber mais pero",
    "colon": ":",
    "that": "dass daß",
    "urging": "go please now geh va",
}

# All words of a threat must share a language, or the German article "die" would match as violence.
# A reflexive is a target that can follow a command, and a curse is a command that needs no target.
THREAT_WORDS = {
    "intent:en": "will ll shall gonna going should",
    "intent:de": "werde werden",
    "intent:fr": "vais allons",
    "intent:es": "voy vamos",
    "violence:en": "kill murder hurt stab shoot strangle punch beat destroy die",
    "violence:de": "töten töte tötet umbringen erschießen erschieß erhäng",
    "violence:fr": "tuer tue tuez frapper crever pends",
    "violence:es": "matar golpear",
    "target:en": "you your u",
    "target:de": "du dir",
    "target:fr,es": "tu te",
    "target:es": "eres usted",
    "reflexive:en": "yourself yourselves urself",
    "reflexive:de": "dich euch",
    "reflexive:fr": "toi vous",
    "curse": "kys stirb verreck crève mátate muérete",
}

# Maximum distance, in tokens, at which a context word affects an insult or a threat.
CONTEXT_WINDOW = 4
THREAT_WEIGHT = 2.0
INTENSIFIED = 1.5
TARGETED = 2.0
NEGATED = 0.05
REPORTED = 0.1

# A lexicon term ending in this wildcard is a stem, and matches every word with that prefix.
STEM_MARK = "*"
STEM_LENGTHS = range(5, 11)

_TRIGGER_CLASSES = ("slur", "violence", "curse")
_MATCH_TYPES = ("insult", "threat", "command", "curse")
_BREAK_SYMBOLS = ("pause", "colon")
_DEFAULT_CLASSES = (("other", 1.0),)
_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r'[^\W_]+|["“”„«»,:]')
_QUOTATION = re.compile(r'"[^"\n]*"|„[^„“\n]*“|“[^“”\n]*”|«[^«»\n]*»')


def candidate_terms(word: str) -> list[str]:
    """Return the terms that could match a word: the word itself, then its stems, longest first."""
    return [
        word,
        *(word[:n] + STEM_MARK for n in reversed(STEM_LENGTHS) if n <= len(word)),
    ]


class AbuseGrammar:
    """The composed grammar and its lexicon. `slurs` adds weighted words and stems as insults."""

    def __init__(self, slurs: Mapping[str, float] | None = None):
        transducers = [
            _insult_transducer(),
            _threat_transducer(),
            _target_transducer(),
            _negation_transducer(),
            _reported_speech_transducer(),
        ]
        self._machine = reduce(Transducer.compose, transducers)
        lexicon = {word: ("slur", weight) for word, weight in (slurs or {}).items()}
        for symbol, words in (WORD_CLASSES | THREAT_WORDS).items():
            lexicon |= dict.fromkeys(words.split(), (symbol, 1.0))
        triggers = {
            term for term in lexicon if lexicon[term][0].startswith(_TRIGGER_CLASSES)
        }
        # Triggers also get the default class, for the paths that tag a different word.
        self._readings = {
            term: (entry, *_DEFAULT_CLASSES) if term in triggers else (entry,)
            for term, entry in lexicon.items()
        }
        self._beginnings = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in sorted(triggers):
            self._beginnings.add_word(term.removesuffix(STEM_MARK))
        self._beginnings.make_automaton()
        self._stem_heads = {
            t[: STEM_LENGTHS[0]] for t in triggers if t.endswith(STEM_MARK)
        }

    def clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield the start, end and score of each clause in the text that the grammar matches.

        A quotation that opens and closes on the same line applies to every clause inside it.
        """
        quote_boundaries = None
        for clause in _CLAUSE.finditer(text):
            lowered = clause[0].lower()
            if not any(self._beginnings.iter(lowered)):
                continue
            token_classes = [self._read(token) for token in _TOKEN.findall(lowered)]
            if all(len(classes) == 1 for classes in token_classes):
                continue
            if quote_boundaries is None:
                spans = (quotation.span() for quotation in _QUOTATION.finditer(text))
                quote_boundaries = [
                    boundary for start, end in spans for boundary in (start + 1, end)
                ]
            if bisect_right(quote_boundaries, clause.start()) % 2:
                token_classes.insert(0, self._read('"'))
            if score := self._machine.total_weight(token_classes):
                yield *clause.span(), score

    def _read(self, token: str) -> tuple[tuple[str, float], ...]:
        if token[: STEM_LENGTHS[0]] in self._stem_heads:
            token = next(
                (term for term in candidate_terms(token) if term in self._readings),
                token,
            )
        return self._readings.get(token, _DEFAULT_CLASSES)


def _update_window(remaining: int, symbol: str, cue_symbol: str) -> int:
    """Return the tokens left in the context window of `cue_symbol`. A break symbol closes it."""
    return (
        CONTEXT_WINDOW
        if symbol == cue_symbol
        else 0 if symbol in _BREAK_SYMBOLS else max(remaining - 1, 0)
    )


def _insult_transducer() -> Transducer:
    """Tag a slur as an insult, with a higher weight directly after an intensifier."""

    def transitions(intensified: bool, symbol: str) -> Iterable[Arc]:
        if symbol == "slur":
            return [(False, "insult", INTENSIFIED if intensified else 1.0)]
        return [(symbol == "intensifier", symbol, 1.0)]

    return Transducer(False, transitions)


def _threat_transducer() -> Transducer:
    """Tag violence as a threat shortly after same-language intent, or a command at phrase start."""

    def transitions(state: tuple[bool, str, int], symbol: str) -> Iterable[Arc]:
        (at_start, intent_language, remaining), (kind, _, language) = (
            state,
            symbol.partition(":"),
        )
        if kind == "violence" and remaining and language == intent_language:
            return [((False, "", 0), f"threat:{language}", THREAT_WEIGHT)]
        if kind in ("violence", "curse"):
            output_symbol = f"command:{language}" if kind == "violence" else kind
            return [((False, "", 0), output_symbol, THREAT_WEIGHT)] if at_start else []
        at_start = (
            kind in (*_BREAK_SYMBOLS, "quote", "urging")
            or at_start
            and kind == "filler"
        )
        intent_language = language if kind == "intent" else intent_language
        return [
            (
                (at_start, intent_language, _update_window(remaining, kind, "intent")),
                symbol,
                1.0,
            )
        ]

    return Transducer((True, "", 0), transitions)


def _target_transducer() -> Transducer:
    """Accept paths with exactly one match, and strip the language suffixes from the symbols.

    A nearby second-person target increases an insult's weight. A threat requires a target in the
    same language, and a command requires a reflexive as the very next word.
    """
    targeted_state = ("targeted", "", 0)

    def transitions(state: tuple[str, str, int], symbol: str) -> Iterable[Arc]:
        (match_type, context_language, remaining), (kind, _, language) = (
            state,
            symbol.partition(":"),
        )
        is_target = kind == "reflexive" or kind == "target" and match_type != "command"
        if kind in _MATCH_TYPES and match_type != "nothing":
            return []
        if kind == "command":
            next_state = (kind, language, 1)
        elif kind in _MATCH_TYPES:
            is_targeted = kind == "curse" or remaining and language in context_language
            next_state = (
                targeted_state if is_targeted else (kind, language, CONTEXT_WINDOW)
            )
        elif is_target and match_type == "nothing":
            next_state = (match_type, language, CONTEXT_WINDOW)
        elif is_target and remaining and context_language in language:
            next_state = targeted_state
        else:
            next_state = (match_type, context_language, max(remaining - 1, 0))
        return [(next_state, kind, 1.0)]

    final_weights = {"insult": 1.0, "targeted": TARGETED}
    return Transducer(
        ("nothing", "", 0), transitions, lambda state: final_weights.get(state[0], 0.0)
    )


def _negation_transducer() -> Transducer:
    """Heavily down-weight a match that closely follows a negation."""

    def transitions(remaining: int, symbol: str) -> Iterable[Arc]:
        weight = NEGATED if remaining and symbol in _MATCH_TYPES else 1.0
        return [(_update_window(remaining, symbol, "negation"), symbol, weight)]

    return Transducer(0, transitions)


def _reported_speech_transducer() -> Transducer:
    """Down-weight a match inside quotation marks or after a reporting verb, as reported speech.

    A reporting verb with a first-person subject, as in "I already said", is ignored. So is one
    before a pause, as in "Nobody called, ...", unless a German "dass" resumes the reported speech.
    """

    def transitions(state: str, symbol: str) -> Iterable[Arc]:
        weight = (
            REPORTED
            if state in ("quoted", "reported") and symbol in _MATCH_TYPES
            else 1.0
        )
        if symbol == "quote":
            state = "own" if state == "quoted" else "quoted"
        elif state == "reported":
            state = "paused" if symbol == "pause" else state
        elif (state, symbol) in (
            ("own", "report"),
            ("paused", "report"),
            ("paused", "that"),
        ):
            state = "reported"
        elif state != "quoted" and symbol != "filler":
            state = "first person" if symbol == "writer" else "own"
        return [(state, symbol, weight)]

    return Transducer("own", transitions)
