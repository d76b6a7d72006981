"""License detection using conditional compression.

A text block containing a notice compresses better when the compressor is primed with that notice.
Blocks around license keywords are therefore compressed once as a baseline and once with each
template as a raw zstandard dictionary. The templates with the largest savings are then diffed
against the block word by word, to confirm or reject the match and report any wording differences.

The keyword prefilter is only an optimization. Without it every block is scanned, which also finds
notices whose keyword is misspelled.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nightfare.llm.corpus import configure_session, sanitize_text
from nightfare.llm.license_templates import (
    LICENSE_KEYWORD_PATTERN,
    BASE_LICENSES,
    TEMPLATES,
    LicenseTemplate,
)

_WORD_PATTERN = re.compile(r"[^\W_]+")
_NEGATION_PATTERN = re.compile(
    r"\b(?:not|never|no\W+longer|neither|nor)\b|n['’]t\b", re.IGNORECASE
)
_CLAUSE_END_PATTERN = re.compile(r"[.!?;,:]\s|\n\W*\n")
# How many words before a notice are checked for negation, and the maximum lookback in characters.
_NEGATION_WORDS, _NEGATION_CHARS = 3, 80
# Maximum distance in characters from the start of a license's conditions to an extending clause.
_CONDITIONS_CHARS = 800
# zstandard searches differently without a dictionary, so savings are measured against a blank one.
_BASELINE_DICTIONARY = bytes(32)
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int32(),
            "similarity": pa.float64(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
            "negated": pa.bool_(),
        }
    )
)


class Notice(NamedTuple):
    """A confirmed license notice, with its character offsets and differences from the template.

    ``negated`` is true if the enclosing clause negates it, as in "no longer licensed under".
    """

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[tuple[str, str]]
    negated: bool


@dataclass(frozen=True)
class ScanSettings:
    """Templates and match thresholds for a license scan.

    A template is a candidate for a block if it saves at least ``min_saving`` times the bytes it
    saves on its own wording. A candidate is confirmed if its key phrase is present and word-level
    similarity reaches ``min_similarity``. ``cues`` is a prefilter regex that every template must
    match. If it is empty, every block is scanned, which is hundreds of times slower on typical text.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    cues: str = LICENSE_KEYWORD_PATTERN
    min_saving: float = 0.5
    min_similarity: float = 0.8

    def validate(self) -> None:
        """Raise ValueError if any template could never match."""
        for template in self.templates:
            has_key_phrase = any(
                True
                for _ in _places(_tokenize(template.key), _tokenize(template.wording))
            )
            if not has_key_phrase or not re.search(
                self.cues, template.wording, re.IGNORECASE
            ):
                raise ValueError(f"{template} must contain its key words and a cue")


def scan_licenses(
    documents: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Add a ``notices`` column listing every license notice in ``text``, in order; see ``Notice``.

    Matching ignores case, punctuation, line breaks and the spelling "licence". Overlapping matches
    are resolved by highest similarity, then by most bytes saved.
    Null or empty text has no notices. All rows are preserved, and empty input gives empty output.
    Any existing ``notices`` column is replaced. No shuffle is required.
    """

    @F.arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(settings)
        for batch in batches:
            has_keyword = pc.match_substring_regex(
                batch, settings.cues, ignore_case=True
            )
            texts = pc.if_else(has_keyword, batch, "").to_pylist()
            yield pa.array([scanner.scan(text) for text in texts], _NOTICES_TYPE)

    settings.validate()
    configure_session(documents.sparkSession)
    return documents.withColumn("notices", find_notices(sanitize_text()))


class LicenseScanner:
    """Detects license notices using one primed compressor per template.

    A short notice saves only about a dozen bytes, which would be lost in the noise of a long block.
    Block size therefore scales with the template: each block is a *core* span of the text plus a
    margin on each side that fits the template. Keyword matches in the same core share one block.
    """

    def __init__(self, settings: ScanSettings = ScanSettings()) -> None:
        self._settings = settings
        self._cues = re.compile(settings.cues, re.IGNORECASE)
        self._plain = _build_compressor(_BASELINE_DICTIONARY)
        self._by_margin = defaultdict(list)
        self._wordings = {
            template: (_tokenize(template.wording), _tokenize(template.key))
            for template in settings.templates
        }
        for template, (words, _) in self._wordings.items():
            wording = " ".join(words).encode()
            compressor = _build_compressor(wording)
            full_saving = _size(self._plain, wording) - _size(compressor, wording)
            margin = 2 ** (len(template.wording) * 3 // 2).bit_length()
            self._by_margin[margin].append((template, compressor, full_saving))

    def scan(self, text: str) -> list[Notice]:
        """Return the non-overlapping license notices in ``text``."""
        notices = []
        for saved_bytes, template, block, core in self.winners(text):
            words = [_normalize_text(word[0]) for word in block]
            for first, last, *match_details in self._confirm(template, words):
                start = block[first].start()
                end = block[last].end()
                if start < core.stop and core.start < end:
                    negated = _is_negated(text, start, end, template)
                    notices.append(
                        Notice(
                            template.license,
                            start,
                            end,
                            saved_bytes,
                            *match_details,
                            negated,
                        )
                    )
        return _drop_superseded_notices(_resolve_overlaps(notices))

    def winners(
        self, text: str
    ) -> Iterator[tuple[int, LicenseTemplate, list[re.Match], range]]:
        """Yield candidates as (bytes saved, template, block, core), best first within each block."""
        for margin, templates in self._by_margin.items():
            for core in self._cores(text, margin // 2):
                block = list(
                    _WORD_PATTERN.finditer(
                        text, max(core.start - margin, 0), core.stop + margin
                    )
                )
                data = _normalize_text(" ".join(word[0] for word in block)).encode()
                baseline_size = _size(self._plain, data)
                candidates = []
                for template, compressor, full_saving in templates:
                    saved_bytes = baseline_size - _size(compressor, data)
                    if saved_bytes >= self._settings.min_saving * full_saving:
                        candidates.append((saved_bytes, template, block, core))
                yield from sorted(candidates, key=lambda candidate: -candidate[0])

    def _cores(self, text: str, size: int) -> Iterator[range]:
        """Yield fixed-size spans that together cover the start of every keyword match."""
        offset = 0
        while offset < len(text) and (keyword_match := self._cues.search(text, offset)):
            offset = keyword_match.start() + size
            yield range(keyword_match.start(), offset)

    def _confirm(self, template: LicenseTemplate, words: list[str]) -> Iterator[tuple]:
        """Yield the first and last word index, similarity and differences per confirmed match."""
        expected, key_phrase = self._wordings[template]
        for key_start in _places(key_phrase, words):
            prefix_length = next(_places(key_phrase, expected))
            first = key_start - _match_extension_length(
                expected[:prefix_length][::-1], words[:key_start][::-1]
            )
            end = key_start + len(key_phrase)
            end += _match_extension_length(
                expected[prefix_length + len(key_phrase) :], words[end:]
            )
            matcher = SequenceMatcher(None, expected, words[first:end], autojunk=False)
            if matcher.ratio() >= self._settings.min_similarity:
                differences = [
                    (
                        " ".join(expected[i1:i2]),
                        " ".join(words[first + j1 : first + j2]),
                    )
                    for tag, i1, i2, j1, j2 in matcher.get_opcodes()
                    if tag != "equal"
                ]
                yield first, end - 1, matcher.ratio(), differences


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor primed with ``dictionary``.

    The fast strategy with a target length leaves literals uncompressed, so only matches save bytes.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, hash_log=12
    )
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)


def _size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    return len(compressor.compress(data))


def _normalize_text(text: str) -> str:
    return text.lower().replace("licenc", "licens")


def _tokenize(text: str) -> list[str]:
    return [_normalize_text(word) for word in _WORD_PATTERN.findall(text)]


def _places(phrase: list[str], words: list[str]) -> Iterator[int]:
    return (
        i for i in range(len(words)) if phrase and words[i : i + len(phrase)] == phrase
    )


def _match_extension_length(expected: list[str], words: list[str]) -> int:
    """Return how many ``words`` extend a match, rewarding matching words and penalizing gaps."""
    matcher = SequenceMatcher(
        None, expected, words[: 2 * len(expected) + 2], autojunk=False
    )
    n_matched, scores = 0, {0: 0}
    for _, start, size in matcher.get_matching_blocks()[:-1]:
        n_matched += size
        scores[start + size] = 4 * n_matched - (start + size)
    return max(scores, key=scores.get)


def _resolve_overlaps(notices: list[Notice]) -> list[Notice]:
    resolved = []
    for notice in sorted(notices, key=lambda n: n.start):
        if resolved and notice.start < resolved[-1].end:
            notice = max(
                resolved.pop(), notice, key=lambda n: (n.similarity, n.saved_bytes)
            )
        resolved.append(notice)
    return resolved


def _drop_superseded_notices(notices: list[Notice]) -> list[Notice]:
    """Drop base license notices that are closely followed by an extending license's clause."""
    superseded_starts = {
        notice.start
        for notice, next_notice in pairwise(notices)
        if BASE_LICENSES.get(next_notice.license) == notice.license
        and next_notice.start - notice.start <= _CONDITIONS_CHARS
    }
    return [notice for notice in notices if notice.start not in superseded_starts]


def _is_negated(text: str, start: int, end: int, template: LicenseTemplate) -> bool:
    clause = _CLAUSE_END_PATTERN.split(text[max(start - _NEGATION_CHARS, 0) : start])[
        -1
    ]
    context = " ".join([*clause.split()[-_NEGATION_WORDS:], text[start:end]])
    return len(_NEGATION_PATTERN.findall(context)) > len(
        _NEGATION_PATTERN.findall(template.wording)
    )
