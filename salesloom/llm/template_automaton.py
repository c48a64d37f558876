"""Compile license templates in SPDX-style markup into word-level automata.

    <<beginOptional>>text<<endOptional>>          optional text; regions may be nested
    <<var;name="holder";match=".+">>              wildcard words; ".*" allows none; ".{2,5}" 2 to 5
    <<var;name="party";match="author|the owner">> one of several alternatives

All other text is mandatory. Matching ignores punctuation, whitespace and ASCII case.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

# Maximum number of words that ".+" and ".*" can match.
MAX_WILDCARD_WORDS = 40

_BYTE_NORMALIZATION_TABLE = bytes(
    (
        ord(chr(byte).lower())
        if chr(byte) in string.ascii_letters + string.digits
        else (byte if byte > 0x7F else ord(" "))
    )
    for byte in range(256)
)
_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH_RULE = re.compile(r'match="(.*?)"', re.DOTALL)
_WORD_RANGE = re.compile(r"\.\{(\d+),(\d+)}")
_WILDCARD_RANGES = {".+": (1, MAX_WILDCARD_WORDS), ".*": (0, MAX_WILDCARD_WORDS)}


def license_words(text: bytes) -> list[bytes]:
    """Tokenize text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) that stores its active states in a bitmask.

    Consuming a word advances state `i` to `i + 1` if that state accepts the word. Optional and
    replaceable regions add epsilon transitions (jumps), which only lead forward.
    """

    def __init__(self, markup: str):
        self.mandatory: list[bytes] = []
        self._size = 0
        self._accepting: dict[bytes, int] = defaultdict(int)
        self._accepting_any = 0
        self._jumps: dict[int, int] = defaultdict(int)

        open_regions: list[int] = []
        for index, part in enumerate(_TAG.split(markup)):
            if index % 2 == 0:
                words = self._add_wording(part)
                self.mandatory += [] if open_regions else words
            elif part.startswith("beginOptional"):
                open_regions.append(self._add_fork())
            elif part == "endOptional" and open_regions:
                self._jumps[open_regions.pop()] |= 1 << self._size
            elif part.startswith("var") and (rule_match := _MATCH_RULE.search(part)):
                self._add_replaceable(rule_match[1])
            else:
                raise ValueError(f"Unexpected template markup: <<{part}>>")
        if open_regions or not self.mandatory:
            raise ValueError(
                "A template needs mandatory wording, and must close its regions."
            )

        self.required = frozenset(self.mandatory)
        self._ordered_jumps = [
            (1 << state, targets) for state, targets in sorted(self._jumps.items())
        ]
        self._initial = self._after_jumps(1)

    def find(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) word offsets of non-overlapping, leftmost-longest matches."""
        last_match_end = 0
        for start, word in enumerate(words):
            if start >= last_match_end and self._initial & self._states_accepting(word):
                if end := self._longest_match(words, start):
                    yield start, end
                    last_match_end = end

    def _longest_match(self, words: Sequence[bytes], start: int) -> int | None:
        active_states, end = self._initial, None
        for position in range(start, len(words)):
            active_states = self._after_jumps(
                (active_states & self._states_accepting(words[position])) << 1
            )
            if not active_states:
                break
            if active_states >> self._size:
                end = position + 1
        return end

    def _states_accepting(self, word: bytes) -> int:
        return self._accepting.get(word, 0) | self._accepting_any

    def _after_jumps(self, active_states: int) -> int:
        for source, targets in self._ordered_jumps:
            if active_states & source:
                active_states |= targets
        return active_states

    def _add_state(self) -> int:
        self._size += 1
        return self._size - 1

    def _add_fork(self) -> int:
        """Add a state with an epsilon transition to the next state; callers add further targets."""
        fork = self._add_state()
        self._jumps[fork] |= 1 << self._size
        return fork

    def _add_wording(self, literal: str) -> list[bytes]:
        words = license_words(literal.encode())
        for word in words:
            self._accepting[word] |= 1 << self._add_state()
        return words

    def _add_replaceable(self, rule: str) -> None:
        if bounds := _WORD_RANGE.fullmatch(rule):
            self._add_free_words(int(bounds[1]), int(bounds[2]))
        elif rule in _WILDCARD_RANGES:
            self._add_free_words(*_WILDCARD_RANGES[rule])
        elif re.search(r"[][(){}*+?\\]", rule):
            raise ValueError(
                f"A replaceable region takes free words or plain wordings: {rule}"
            )
        else:
            self._add_choice(rule.split("|"))

    def _add_free_words(self, min_words: int, max_words: int) -> None:
        fork = self._add_fork()
        for num_skipped in range(1, max_words + 1):
            self._accepting_any |= 1 << self._add_state()
            if max_words - num_skipped >= min_words:
                self._jumps[fork] |= 1 << self._size

    def _add_choice(self, alternatives: Sequence[str]) -> None:
        fork, exit_states = self._add_state(), []
        for alternative in alternatives:
            self._jumps[fork] |= 1 << self._size
            self._add_wording(alternative)
            exit_states.append(self._add_state())
        for state in exit_states:
            self._jumps[state] |= 1 << self._size
