"""License scanning by conditional compression.

Blocks of words around legal cue words are compressed with each template as a zstandard raw dictionary.
A block containing a template saves about as many bytes as the template itself would, regardless of its
other content. Templates are ranked by that reduction, and candidates are verified with a word-level
diff against the block, since a single word can turn one license into another.

The scan is a column function with no shuffle, so other columns and duplicate rows do not affect it. Null
or empty text yields no findings. Every cue word occurrence is checked, and runtime is linear in text length.
"""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.license_texts import CUE_WORDS, DECISIVE_WORDS, TEMPLATES
from forecourt.llm.workers import batch_udf, sanitize_text

# A template is a candidate if it saves at least this fraction of the bytes it saves when compressing itself.
MIN_REDUCTION = 0.3
# A candidate is reported if the number of differing words is at most this fraction of the template's length.
MAX_DIFFERENCE = 0.2

_MAX_NAME_WORDS = 12
_CLAUSE_NUMBER_PATTERN = r"(?m:^)[^\w\n]*\d{1,2}[.)](?= +\w)"
_VERSION_PREFIX_PATTERN = r"(?i:version|v)(?=\W{0,9}\d)"
_WORD = re.compile(
    rf"{_CLAUSE_NUMBER_PATTERN}|{_VERSION_PREFIX_PATTERN}|(\d+(?:\.\d+)*+|(?i:[al]?gpl)|[^\W\d_]+)"
)
_SPELLINGS = {"licence": "license", "licenced": "licensed"}
_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "reduction": pa.float64(),
        "confirmed": pa.bool_(),
        "differences": pa.list_(pa.string()),
    }
)


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return normalized words and their character spans, dropping punctuation, clause numbers and version prefixes."""
    words, spans = [], []
    for match in _WORD.finditer(text):
        if match[1]:
            word = match[1].lower().removesuffix(".0")
            words.append(_SPELLINGS.get(word, word))
            spans.append(match.span())
    return words, spans


def _encode_with_checksums(words: Sequence[str]) -> bytes:
    """Append an incompressible checksum to each word, so that matching even a two-word name saves several bytes."""
    return b"".join(
        word + zlib.crc32(word).to_bytes(4) for word in map(str.encode, words)
    )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # Faster strategies skip positions and would occasionally miss a short license name.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=5,
        hash_log=12,
        chain_log=12,
        window_log=14,
    )
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class _Match(NamedTuple):
    """A template match, with positions given as word offsets into the text."""

    license: str
    first: int
    end: int
    reduction: float
    confirmed: bool
    differences: list[str]
    agreement: int


class _Template:
    def __init__(self, license_id: str, text: str) -> None:
        self.license = license_id
        self.words = _tokenize(text)[0]
        self.cue = next(
            (word for word in CUE_WORDS if word in self.words), max(self.words, key=len)
        )
        self.compressor = _build_compressor(_encode_with_checksums(self.words))

    def align(
        self, block: Sequence[str | None], offset: int, reduction: float
    ) -> _Match | None:
        """Return the best alignment with `block`, or None if it differs too much.

        Differences are formatted as `template words -> block words`.
        """
        max_edits = int(MAX_DIFFERENCE * len(self.words))
        if len(set(self.words).difference(block)) > max_edits:
            return None
        anchor = SequenceMatcher(
            None, self.words, block, autojunk=False
        ).find_longest_match()
        start = max(anchor.b - anchor.a - max_edits, 0)
        window = block[start : anchor.b - anchor.a + len(self.words) + max_edits]
        runs = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        gaps = [(self.words[: runs[0].a], [])]
        gaps += [
            (self.words[a.a + a.size : b.a], window[a.b + a.size : b.b])
            for a, b in pairwise(runs)
        ]
        gaps += [(self.words[runs[-1].a + runs[-1].size :], [])]
        n_edits = sum(max(len(expected), len(actual)) for expected, actual in gaps)
        changed = [word for expected, actual in gaps for word in (*expected, *actual)]
        # Name-only templates must match in full, since every word helps identify the license.
        if (
            n_edits > max_edits
            or None in changed
            or (
                len(self.words) <= _MAX_NAME_WORDS
                and any(expected for expected, _ in gaps)
            )
        ):
            return None
        return _Match(
            self.license,
            offset + start + runs[0].b,
            offset + start + runs[-1].b + runs[-1].size,
            reduction,
            not any(word in DECISIVE_WORDS or word[0].isdigit() for word in changed),
            [
                f"{' '.join(expected)} -> {' '.join(actual)}".strip()
                for expected, actual in gaps
                if expected or actual
            ],
            len(self.words) - 2 * n_edits,
        )


class _TemplateBucket:
    """Templates of similar length that are scored against the same blocks."""

    def __init__(self, templates: Sequence[_Template]) -> None:
        self.templates = templates
        self.cues = {template.cue for template in templates}
        self.reach = int(
            (1 + MAX_DIFFERENCE) * max(len(template.words) for template in templates)
        )
        self.plain = _build_compressor(bytes(8))
        self.best_savings = [
            max(self._savings(template.words, [template])[0], 1)
            for template in templates
        ]

    def _savings(
        self, words: Sequence[str], templates: Sequence[_Template]
    ) -> list[int]:
        # Pad the input because the compressor never starts a match in the last few bytes.
        data = _encode_with_checksums(words) + bytes(range(16))
        baseline_size = len(self.plain.compress(data))
        return [
            baseline_size - len(template.compressor.compress(data))
            for template in templates
        ]

    def matches(self, words: Sequence[str]) -> Iterator[_Match]:
        """Yield template matches from the blocks around cue words.

        Blocks are grid-aligned so that nearby cues share one. Each extends a template's length beyond its cues.
        """
        for cell in sorted(
            {i // self.reach for i, word in enumerate(words) if word in self.cues}
        ):
            offset = max(cell - 1, 0) * self.reach
            block = words[offset : (cell + 2) * self.reach]
            savings = self._savings(block, self.templates)
            reductions = [
                saved / best
                for saved, best in zip(savings, self.best_savings, strict=True)
            ]
            for reduction, template in sorted(
                zip(reductions, self.templates, strict=True), key=lambda pair: -pair[0]
            ):
                if reduction < MIN_REDUCTION:
                    break
                unmatched: list[str | None] = list(block)
                while match := template.align(unmatched, offset, min(reduction, 1.0)):
                    yield match
                    unmatched[match.first - offset : match.end - offset] = [None] * (
                        match.end - match.first
                    )


def _find_licenses(text: str, buckets: Sequence[_TemplateBucket]) -> list[tuple]:
    """Return the license findings in `text`, resolving overlaps by keeping the match with the highest agreement."""
    words, spans = _tokenize(text)
    covered, selected = bytearray(len(words)), []
    matches = (match for bucket in buckets for match in bucket.matches(words))
    for match in sorted(
        matches, key=lambda m: (-m.agreement, -m.reduction, m.first, m.license)
    ):
        if not any(covered[match.first : match.end]):
            covered[match.first : match.end] = b"\1" * (match.end - match.first)
            selected.append(match)
    return [
        (
            m.license,
            spans[m.first][0],
            spans[m.end - 1][1],
            m.reduction,
            m.confirmed,
            m.differences,
        )
        for m in sorted(selected, key=lambda m: m.first)
    ]


def scan_licenses(
    text: Column, templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> Column:
    """Return the licenses found in `text` as an array of structs, ordered by position.

    `templates` maps each license to its template texts. A finding contains the `license`, its `start` and
    exclusive `end` in code points, the `reduction` from 0 to 1, and the `differences` from the template.
    It is `confirmed` unless a difference involves a number or a word that changes the license terms.
    """
    template_texts = [
        (license_id, variant)
        for license_id, texts in templates.items()
        for variant in texts
    ]

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compiled = [
            _Template(license_id, variant) for license_id, variant in template_texts
        ]
        name_only = [
            template for template in compiled if len(template.words) <= _MAX_NAME_WORDS
        ]
        buckets = [
            _TemplateBucket(group)
            for group in (
                name_only,
                [template for template in compiled if template not in name_only],
            )
            if group
        ]
        cues = {template.cue for template in compiled}
        spellings = cues | {
            alias for alias, canonical in _SPELLINGS.items() if canonical in cues
        }
        cue_pattern = (
            rf"(^|\PL)({'|'.join(map(re.escape, sorted(spellings)))})v?(\PL|$)"
        )
        for texts in batches:
            candidates = pc.if_else(
                pc.match_substring_regex(texts, cue_pattern, ignore_case=True),
                texts,
                "",
            )
            yield pa.array(
                [
                    _find_licenses(text, buckets) if text else []
                    for text in candidates.to_pylist()
                ],
                pa.list_(_FINDING_TYPE),
            )

    return batch_udf(
        scan_batches,
        from_arrow_type(pa.list_(_FINDING_TYPE)).simpleString(),
        sanitize_text(text),
    )
