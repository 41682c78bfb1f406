"""License detection using templates with optional and replaceable regions.

The markup follows the SPDX license list:

* ``<<beginOptional>> ... <<endOptional>>`` encloses optional text. Regions may be nested.
* ``<<var;name="noun";match="license|licence">>`` matches one of the listed alternatives.
* ``<<var;name="holder";match=".{0,5000}">>`` matches any words within that character length, counting one space between
  words and ignoring punctuation. ``.+``, ``.*``, ``.{5,}`` and variables without a constraint have no upper bound.
* ``<<var;name="work";words="1-3">>`` matches that many arbitrary words.

Any other ``match`` pattern is rejected, and all other words are required. The templates are compiled into a single
word-level automaton. It is acyclic, so each state is evaluated once, vectorised over all positions in a batch of texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendspark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    records,
    find_run_bounds,
)
from trendspark.llm.license_templates import TEMPLATES
from trendspark.llm.tasks import Columns, annotate
from trendspark.llm.words import ALPHANUMERIC, TokenizedTexts

_START, _OPEN = -1, 1 << 40
_TAG_PATTERN = re.compile(
    r"(<<(?:beginOptional|endOptional|var)(?:;.*?)?>>)", re.DOTALL
)
_WILDCARD_PATTERN = re.compile(
    r"\.(?:(?P<sign>[*+?])|\{(?P<least>\d+)(?P<comma>,?)(?P<most>\d*)\})\??"
)
_QUANTIFIER_BOUNDS = {"*": (0, _OPEN), "+": (1, _OPEN), "?": (0, 1)}
_ALTERNATIVES_PATTERN = re.compile(r"(?:[^\\^$*+?()\[\]{}]|\\\W)*")
# No-break space, section, copyright and registered signs, guillemets, and Unicode's general punctuation, as UTF-8.
_TYPOGRAPHY_PATTERNS = (
    re.compile(rb"\xc2[\xa0\xa7\xa9\xab\xae\xbb]"),
    re.compile(rb"\xe2(?:\x80[\x80-\xbf]|\x81[\x80-\xaf])"),
)
_MATCH_FIELDS = {
    "template": pa.int32(),
    "label": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "wording": pa.float64(),
    "plain": pa.bool_(),
}
_RESULT_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "licenses": pa.list_(pa.struct(_MATCH_FIELDS))}
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, which lists all matches of the ``(label, markup)`` templates in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z is lowercased and other characters are
    ignored. Each match has the ``template`` index, its ``label``, the word span ``[start, end)``, and ``wording``, the
    fraction of the template's literal words (including optional ones) found in the text. Matching also ignores
    typographic quotes, dashes and spaces; ``plain`` is true if the matched words contain none.

    Replaceable regions are non-greedy. Matches of one template that share a start or end are deduplicated, keeping the
    one with the most literal words, then the shortest. Matches of different templates may overlap.

    Null and empty texts have no words and no matches. Texts are never truncated, and each row is scanned independently,
    regardless of its other columns. Existing output columns are overwritten, and empty input returns no rows.
    """
    return annotate(docs, Automaton.compile(templates).scan, _RESULT_SCHEMA)


class _Wildcard(NamedTuple):
    """Matches between ``least`` and ``most`` arbitrary words or characters."""

    least: int
    most: int
    in_characters: bool


class _State(NamedTuple):
    """An automaton state, entered from any of ``sources`` by consuming a vocabulary word or a wildcard."""

    sources: tuple[int, ...]
    reads: int | _Wildcard


@dataclass(frozen=True)
class Automaton:
    """Word-level NFA with ``states`` in topological order. ``finals`` holds the accepting states of each template."""

    vocabulary: pa.Array
    states: list[_State]
    finals: list[set[int]]
    labels: pa.Array
    fixed_words: np.ndarray

    @classmethod
    def compile(cls, templates: Sequence[tuple[str, str]]) -> Automaton:
        """Compile ``(label, markup)`` templates into an automaton.

        Raises ``ValueError`` for unbalanced markup, an unsupported pattern or a template with no required words.
        """
        builder = _AutomatonBuilder()
        compiled = [builder.add_template(markup) for _, markup in templates]
        return cls(
            vocabulary=pa.array(list(builder.vocabulary), pa.large_binary()),
            states=builder.states,
            finals=[final_states for final_states, _ in compiled],
            labels=pa.array([label for label, _ in templates], pa.string()),
            fixed_words=np.array([n_literals for _, n_literals in compiled], np.int64),
        )

    def scan(self, texts: list[bytes]) -> Columns:
        masked_texts = list(map(_mask_typography, texts))
        words = TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)
        tokens = (
            words
            if masked_texts == texts
            else TokenizedTexts.of(masked_texts, ALPHANUMERIC, lower=True)
        )
        template_idx, start, end, n_literals = _deduplicate_matches(
            self._accepted(_TokenSequence(tokens, tokens.ids(self.vocabulary)))
        )
        start, end = (
            words.starts.searchsorted(tokens.starts[token_idx], "right") - 1
            for token_idx in (start, end - 1)
        )
        text_idx = words.text_of(start)
        spans = map(slice, words.starts[start], words.ends[end])
        matches = records(
            template=template_idx,
            label=self.labels.take(template_idx),
            start=start - words.bounds[text_idx],
            end=end + 1 - words.bounds[text_idx],
            wording=n_literals / self.fixed_words[template_idx],
            plain=np.fromiter(
                (
                    tokens is words or tokens.data[span] == words.data[span]
                    for span in spans
                ),
                bool,
            ),
        )
        return {
            "n_words": words.counts,
            "licenses": to_list_array(
                matches, lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
            ),
        }

    def _accepted(self, sequence: _TokenSequence) -> np.ndarray:
        """Return the best accepting paths per end position as four rows: template, start, end, literal word count."""
        paths_by_state: dict[int, np.ndarray] = {}
        for state_id, (sources, symbol) in enumerate(self.states):
            incoming = [
                paths_by_state[source] for source in sources if source in paths_by_state
            ]
            incoming += [sequence.openings(symbol)] if _START in sources else []
            if incoming:
                transition = (
                    sequence.skip if isinstance(symbol, _Wildcard) else sequence.read
                )
                paths = transition(np.concatenate(incoming, axis=1), symbol)
                paths_by_state |= {state_id: paths} if paths.size else {}
        matches = (
            np.insert(paths_by_state[state], 0, template_idx, axis=0)
            for template_idx, final_states in enumerate(self.finals)
            for state in final_states & paths_by_state.keys()
        )
        return np.concatenate([np.empty((4, 0), np.int64), *matches], axis=1)


@dataclass(frozen=True)
class _TokenSequence:
    """Input tokens for the automaton. Path arrays have three rows: start, end and number of literal words matched."""

    words: TokenizedTexts
    ids: np.ndarray

    def openings(self, symbol: int) -> np.ndarray:
        positions = np.flatnonzero(self.ids == symbol)
        return np.stack([positions, positions, 0 * positions])

    def read(self, paths: np.ndarray, symbol: int) -> np.ndarray:
        paths = paths[:, self.ids.take(paths[1], mode="clip") == symbol]
        return _keep_best_per_end(paths[:, paths[1] < self._stops(paths)]) + [
            [0],
            [1],
            [1],
        ]

    def skip(self, paths: np.ndarray, wildcard: _Wildcard) -> np.ndarray:
        """Advance ``paths`` over a wildcard.

        Each position keeps only the last path that can reach it, so even unbounded wildcards take linear time.
        """
        start, end, n_literals = paths = _keep_best_per_end(paths)
        min_end = end + wildcard.least
        max_end = end + wildcard.most
        if wildcard.in_characters:
            char_offsets = self._characters_before
            min_end = char_offsets.searchsorted(
                char_offsets[end] + wildcard.least + bool(wildcard.least)
            )
            max_end = (
                char_offsets.searchsorted(
                    char_offsets[end] + wildcard.most + 1, "right"
                )
                - 1
            )
        max_end = np.minimum.reduce(
            [max_end, self._stops(paths), np.append(min_end[1:], _OPEN) - 1]
        )
        sizes = np.maximum(max_end - min_end + 1, 0)
        return np.stack(
            [
                start[get_segment_ids(sizes)],
                concat_ranges(min_end, sizes),
                n_literals[get_segment_ids(sizes)],
            ]
        )

    def _stops(self, paths: np.ndarray) -> np.ndarray:
        return self.words.bounds[self.words.text_of(paths[0]) + 1]

    @cached_property
    def _characters_before(self) -> np.ndarray:
        """Character offset of each word, assuming a single space after every word."""
        is_char_start = self.words.inside & (
            np.frombuffer(self.words.data, np.uint8) & 0xC0 != 0x80
        )
        return lengths_to_offsets(
            np.add.reduceat(is_char_start, self.words.starts, dtype=np.int64) + 1
        )


def _keep_best_per_end(paths: np.ndarray) -> np.ndarray:
    start, end, n_literals = paths
    order = np.lexsort((-start, -n_literals, end))
    return paths[:, order[find_run_bounds(end[order])[:-1]]]


def _deduplicate_matches(matches: np.ndarray) -> np.ndarray:
    """Deduplicate each template's matches by end, then by start, keeping the one with the most literal words."""
    for key_row in (2, 1):
        template_idx, start, end, n_literals = matches
        order = np.lexsort((end - start, -n_literals, template_idx, matches[key_row]))
        matches = matches[
            :, order[find_run_bounds(matches[key_row][order], template_idx[order])[:-1]]
        ]
    return matches


@dataclass
class _AutomatonBuilder:
    """Builds an automaton incrementally. ``frontier`` is the set of states that can precede a template's next word."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    states: list[_State] = field(default_factory=list)

    def add_template(self, markup: str) -> tuple[set[int], int]:
        """Add a template and return its accepting states and the maximum number of literal words in a match."""
        frontier, optional_stack, n_literals = {_START}, [], 0
        for part in _TAG_PATTERN.split(markup):
            if part.startswith("<<beginOptional"):
                optional_stack.append(frontier)
            elif part.startswith("<<endOptional"):
                if not optional_stack:
                    raise ValueError(
                        f"An optional region ends that never began: {markup!r}"
                    )
                frontier = frontier | optional_stack.pop()
            elif isinstance(
                content := (
                    _parse_variable(part)
                    if _TAG_PATTERN.fullmatch(part)
                    else [_tokenise(part)]
                ),
                _Wildcard,
            ):
                # Leading wildcards carry no information, so a match starts at its first literal word.
                frontier = frontier & {_START} | self._add_state(
                    frontier - {_START}, content
                )
            else:
                frontier = set().union(
                    *(self._add_wording(frontier, phrase) for phrase in content)
                )
                n_literals += max(map(len, content))
        if optional_stack or _START in frontier:
            raise ValueError(
                f"A template needs closed regions and a mandatory word: {markup!r}"
            )
        return frontier, n_literals

    def _add_wording(self, frontier: set[int], phrase: list[bytes]) -> set[int]:
        for word in phrase:
            frontier = self._add_state(
                frontier, self.vocabulary.setdefault(word, len(self.vocabulary))
            )
        return frontier

    def _add_state(self, frontier: set[int], symbol: int | _Wildcard) -> set[int]:
        self.states.append(_State(tuple(frontier), symbol))
        return {len(self.states) - 1}


def _parse_variable(tag: str) -> _Wildcard | list[list[bytes]]:
    """Parse a ``<<var>>`` tag into a wildcard or a list of tokenised alternatives."""
    attributes = dict(re.findall(r'(\w+)="(.*?)"(?=;|>>)', tag, re.DOTALL))
    if "words" in attributes:
        return _Wildcard(
            *map(int, attributes["words"].partition("-")[::2]), in_characters=False
        )
    pattern = re.sub(r"\A\((?:\?:)?([^()]*)\)\Z", r"\1", attributes.get("match", ".+"))
    if quantifier := _WILDCARD_PATTERN.fullmatch(pattern):
        max_length = quantifier["most"] or (
            _OPEN if quantifier["comma"] else quantifier["least"]
        )
        return _Wildcard(
            *(
                _QUANTIFIER_BOUNDS.get(quantifier["sign"])
                or map(int, (quantifier["least"], max_length))
            ),
            in_characters=True,
        )
    if not (_ALTERNATIVES_PATTERN.fullmatch(pattern) and _tokenise(pattern)):
        raise ValueError(
            f"The pattern {pattern!r} cannot be compiled; give wordings, a length or a number of words"
        )
    return [_tokenise(alternative) for alternative in re.split(r"(?<!\\)\|", pattern)]


def _mask_typography(text: bytes) -> bytes:
    """Replace typographic characters with spaces, preserving byte offsets."""
    for length, pattern in enumerate(_TYPOGRAPHY_PATTERNS, start=2):
        text = pattern.sub(b" " * length, text)
    return text


def _tokenise(phrase: str) -> list[bytes]:
    return (
        TokenizedTexts.of([_mask_typography(phrase.encode())], ALPHANUMERIC, lower=True)
        .strings()
        .to_pylist()
    )
