"""Compile SPDX license list templates to word-level automata.

``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole, and may be nested.
``<<var;name="...";match="...">>`` is replaceable: by one of the listed alternatives if ``match`` is
like ``is|has been``, by ``m`` to ``n`` words if it is ``.{m,n}``, and otherwise by any number of
words, at least one for ``.+``. All other text is mandatory and must match word for word. ASCII
case, punctuation and line breaks are ignored.
"""

import re
from collections.abc import Iterator, Sequence

_ANY_WORD = b""
_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH_ATTRIBUTE_PATTERN = re.compile(r'match="([^"]*)"')
_ALTERNATIVES_PATTERN = re.compile(r"[\w\s|()'-]+")
_BOUNDED_WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split ``text`` into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TokenAutomaton:
    """A nondeterministic finite automaton that starts in state 0 and loops only in unbounded regions.

    Attributes:
        mandatory: Words that every matching text must contain.
    """

    def __init__(self, template: str):
        self.mandatory: set[bytes] = set()
        self._moves: list[dict[bytes, list[int]]] = [{}]
        self._skips: list[set[int]] = [{0}]
        self._accepting = self._compile(template)
        # Epsilon transitions only point forward, so one reverse pass computes their closure.
        for closure in reversed(self._skips):
            closure.update(*(self._skips[target] for target in tuple(closure)))

    def matches(
        self, words: Sequence[bytes], *, lazy: bool = False
    ) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end of every match not contained in an earlier one.

        Matching is greedy by default. With ``lazy``, unbounded regions consume as few words as
        possible, so that a match does not extend into the next occurrence of the template.
        """
        best_by_start = {}
        for loop_count, start, end in self._accepted(words, lazy):
            if start not in best_by_start or loop_count <= best_by_start[start][0]:
                best_by_start[start] = loop_count, end
        last_end = 0
        for start, (_, end) in sorted(best_by_start.items()):
            if end > last_end:
                last_end = end
                yield start, end

    def _accepted(
        self, words: Sequence[bytes], lazy: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the loop count (0 unless ``lazy``), start and end of the best match at each end.

        Only the best partial match is kept per state, so the words are scanned in a single pass.
        """
        start_words = {word for state in self._skips[0] for word in self._moves[state]}
        active: dict[int, tuple[int, int]] = {}
        for position, word in enumerate(words):
            if word in start_words:
                candidate = 0, position
                for state in self._skips[0]:
                    active[state] = min(candidate, active.get(state, candidate))
            if active:
                active = self._step(active, word, lazy)
                if self._accepting in active:
                    yield *active[self._accepting], position + 1

    def _step(
        self, active: dict[int, tuple[int, int]], word: bytes, lazy: bool
    ) -> dict[int, tuple[int, int]]:
        next_active = {}
        for state, (loop_count, start) in active.items():
            for label in (word, _ANY_WORD):
                for target in self._moves[state].get(label, ()):
                    candidate = loop_count + (lazy and target == state), start
                    for next_state in self._skips[target]:
                        next_active[next_state] = min(
                            candidate, next_active.get(next_state, candidate)
                        )
        return next_active

    def _compile(self, template: str) -> int:
        state, optional_starts = 0, []
        for index, part in enumerate(_MARKUP_PATTERN.split(template)):
            if index % 2 == 0:
                words = split_words(part.encode())
                state = self._add_words(state, words)
                if not optional_starts:
                    self.mandatory.update(words)
            elif part == "beginOptional":
                optional_starts.append(state)
            elif part == "endOptional" and optional_starts:
                state = self._join([optional_starts.pop(), state])
            elif part.startswith("var") and (
                match_attribute := _MATCH_ATTRIBUTE_PATTERN.search(part)
            ):
                state = self._add_replaceable(state, match_attribute[1])
            else:
                raise ValueError(f"Unexpected markup <<{part}>>")
        if optional_starts or not self.mandatory:
            raise ValueError(
                "A template must close its optional regions and have mandatory words"
            )
        return state

    def _add_replaceable(self, state: int, pattern: str) -> int:
        if _ALTERNATIVES_PATTERN.fullmatch(pattern):
            alternatives = [
                split_words(alternative.encode()) for alternative in pattern.split("|")
            ]
            return self._join([self._add_words(state, words) for words in alternatives])
        bounds = _BOUNDED_WILDCARD_PATTERN.fullmatch(pattern)
        min_words = int(bounds[1]) if bounds else int(pattern == ".+")
        end_states = [state]
        for _ in range(int(bounds[2]) if bounds else 1):
            end_states.append(self._add_words(end_states[-1], [_ANY_WORD]))
        if not bounds:
            self._moves[end_states[-1]][_ANY_WORD] = [end_states[-1]]
        # A match must start on a literal word, so a leading wildcard region may be empty.
        return self._join(end_states[min_words:] if self.mandatory else end_states)

    def _add_words(self, state: int, words: Sequence[bytes]) -> int:
        for word in words:
            next_state = self._join([])
            self._moves[state].setdefault(word, []).append(next_state)
            state = next_state
        return state

    def _join(self, states: Sequence[int]) -> int:
        """Add and return a new state with an epsilon transition from each of ``states``."""
        new_state = len(self._moves)
        self._moves.append({})
        self._skips.append({new_state})
        for state in states:
            self._skips[state].add(new_state)
        return new_state
