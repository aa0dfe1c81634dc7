"""License detection by matching texts against templates with optional and replaceable regions.

The markup follows the SPDX license templates:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region. Optional regions can be nested.
- ``<<var;match="a|b c">>`` matches one of the listed alternatives.
- ``<<var;words="20">>`` matches between one and ``words`` arbitrary words (12 by default).

Everything else is mandatory and must match word for word. Each template is compiled to a word-level automaton, which
only runs on texts that contain all of its mandatory words. A word is a run of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased, so punctuation, line breaks and comment markers are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    greatest,
    lit,
    sort_array,
    when,
)

from funnelwright.functions.columns import unique_column_name
from funnelwright.llm.license_templates import CONFIDENCE, TEMPLATES, Template
from funnelwright.llm.support.batches import Texts, map_texts

REPLACEABLE_WORDS = 12
_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_ANY_WORD = b""
_MATCH_TYPE = pa.struct(
    {"label": pa.string(), "kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_SCAN_SCHEMA = "n_words long, matches array<struct<label: string, kind: string, start: long, end: long>>"


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


class Automaton:
    """A template compiled to an acyclic nondeterministic finite automaton (NFA). State 0 is the start state."""

    def __init__(self, markup: str) -> None:
        self.mandatory: set[bytes] = set()
        self._moves: list[dict[bytes, set[int]]] = [defaultdict(set)]
        # ``end_states`` holds the states in which the markup parsed so far can end. An optional region is made
        # skippable by also keeping the end states from before it.
        end_states, optional_stack = {0}, []
        for index, part in enumerate(_TAG.split(markup)):
            tag = part.partition(";")[0] if index % 2 else None
            if tag is None:
                words = _tokenize(part.encode())
                self.mandatory.update(() if optional_stack else words)
                end_states = self._append(end_states, words)[-1]
            elif tag == "beginOptional":
                optional_stack.append(end_states)
            elif tag == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif tag == "var":
                end_states = self._append_replaceable(
                    end_states, dict(_ATTRIBUTE.findall(part))
                )
            else:
                raise ValueError(f"Unexpected <<{part}>> in a license template")
        if optional_stack or not self.mandatory:
            raise ValueError(
                "A license template must close its optional regions and have mandatory words"
            )
        self._accepting = end_states

    def _append(self, end_states: set[int], words: Sequence[bytes]) -> list[set[int]]:
        """Add a state for each word, and return the end states before the first word and after each word."""
        state_sets = [end_states]
        for word in words:
            for state in state_sets[-1]:
                self._moves[state][word].add(len(self._moves))
            state_sets.append({len(self._moves)})
            self._moves.append(defaultdict(set))
        return state_sets

    def _append_replaceable(
        self, end_states: set[int], attributes: dict[str, str]
    ) -> set[int]:
        if attributes.get("match", ".+") == ".+":
            wildcards = [_ANY_WORD] * int(attributes.get("words", REPLACEABLE_WORDS))
            return set().union(*self._append(end_states, wildcards)[1:])
        alternatives = [
            _tokenize(alternative.encode())
            for alternative in attributes["match"].split("|")
        ]
        return set().union(
            *[self._append(end_states, alternative)[-1] for alternative in alternatives]
        )

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) word span of each match that is not contained in another match."""
        start_transitions, max_end = self._moves[0], 0
        for start in (
            index
            for index, word in enumerate(words)
            if word in start_transitions or _ANY_WORD in start_transitions
        ):
            states, end = {0}, 0
            for index in range(start, len(words)):
                successors = (
                    self._moves[state].get(word, ())
                    for state in states
                    for word in (words[index], _ANY_WORD)
                )
                if not (states := set().union(*successors)):
                    break
                if states & self._accepting:
                    end = index + 1
            if end > max_end:
                max_end = end
                yield start, end


def _scan(texts: Texts, automata: list[tuple[str, str, Automaton]]) -> pa.Array:
    vocabulary = set().union(*[automaton.mandatory for _, _, automaton in automata])
    results = []
    for words in map(_tokenize, texts):
        present_words = vocabulary.intersection(words)
        matches = [
            (label, kind, start, end)
            for label, kind, automaton in automata
            if automaton.mandatory <= present_words
            for start, end in automaton.matches(words)
        ]
        results.append((len(words), sorted(matches, key=lambda match: match[2:])))
    return pa.array(
        results, pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_column: str = "text",
) -> DataFrame:
    """Scan each row's full text for licenses and add the result columns, overwriting any with the same names.

    ``n_words`` is the word count. ``matches`` lists the ``label`` and ``kind`` of each template match, with word
    offsets ``start`` (inclusive) and ``end`` (exclusive). ``licenses`` holds the sorted distinct labels, and
    ``license_score`` is the highest confidence of any match, or 0 if there are none.

    Null and empty texts have no words and no matches. Matches of different templates may overlap, and all are listed.
    No rows are dropped, and empty input produces empty output.
    """
    automata = [
        (template.label, template.kind, Automaton(template.markup))
        for template in templates
    ]
    temp_column = unique_column_name(documents, "scan")
    matches = col(temp_column)["matches"]
    confidences = [
        when(array_contains(matches["kind"], kind), value)
        for kind, value in CONFIDENCE.items()
    ]
    result_columns = {
        "n_words": col(temp_column)["n_words"],
        "matches": matches,
        "licenses": sort_array(array_distinct(matches["label"])),
        "license_score": greatest(lit(0.0), *confidences),
    }
    scanned = documents.withColumn(
        temp_column,
        map_texts(text_column, partial(_scan, automata=automata), _SCAN_SCHEMA),
    )
    return scanned.withColumns(result_columns).drop(temp_column)
