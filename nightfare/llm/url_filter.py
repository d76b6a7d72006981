"""Allow or block URLs by host and path, evaluating all rules in a single pass over each URL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.llm.corpus import configure_session, sanitize_text, unique_column_name
from nightfare.llm.globs import GlobAutomaton

VERDICTS = ("allow", "block")

# The bitmasks use 64 bytes per pattern byte, so this caps the broadcast at 128 MB.
MAX_PATTERN_BYTES = 2_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Rule matching URLs on a host or any of its subdomains whose path starts with ``path``.

    Both support ``GlobAutomaton`` wildcards. An empty path matches any path, even a missing one.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in VERDICTS
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"{self} needs a verdict of {VERDICTS}, a host and a path from /"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def patterns(self) -> list[str]:
        """Return glob patterns for the canonical URL: a leading dot, the host and the path."""
        host = "*." + self.host.encode().lower().decode()
        return [f"{host}{self.path}**"] if self.path else [host, f"{host}/**"]


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; query and fragment are dropped. The
    longest matching rule takes precedence, and block rules win ties. If none matches, the rule is
    null and the verdict comes from retrying without the user info, port and trailing dot, so these
    cannot be used to bypass a rule. If there is still no match, the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. URLs are never truncated for
    matching. Every input row is returned, so empty input produces empty output. Existing columns
    with any of the four output names are overwritten.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    globs = [(pattern, rule) for rule in sorted_rules for pattern in rule.patterns()]
    if sum(len(pattern.encode()) for pattern, _ in globs) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"The rules exceed {MAX_PATTERN_BYTES} bytes; apply them in several sets"
        )
    outcomes = [{"rule": rule.name, "verdict": rule.verdict} for _, rule in globs]
    outcome_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
    outcome_lookup = pa.array(
        [*outcomes, {"rule": None, "verdict": default}], outcome_type
    )
    automaton = GlobAutomaton([pattern for pattern, _ in globs])

    @F.arrow_udf("rule string, verdict string")
    def match_rules(canonical_urls: pa.Array, stripped_urls: pa.Array) -> pa.Array:
        rule_indices = automaton.first_matches(canonical_urls.to_pylist())
        verdict_indices = rule_indices.copy()
        retry_rows = np.flatnonzero(
            (rule_indices < 0) & np.asarray(stripped_urls.is_valid())
        )
        if len(retry_rows):
            verdict_indices[retry_rows] = automaton.first_matches(
                stripped_urls.take(retry_rows).to_pylist()
            )
        rule_outcomes, verdict_outcomes = (
            outcome_lookup.take(indices % len(outcome_lookup))
            for indices in (rule_indices, verdict_indices)
        )
        return pa.StructArray.from_arrays(
            [rule_outcomes.field(0), verdict_outcomes.field(1)], type=outcome_type
        )

    def to_canonical_url(host: Column) -> Column:
        return F.concat(F.lit("."), host, "path").cast("binary")

    configure_session(pages.sparkSession)
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    outcome_col = unique_column_name(pages, "outcome")
    stripped_host = F.regexp_replace("host", _HOST_STRIP_PATTERN, "")
    return (
        pages.withColumns(
            {
                "host": F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
                "path": path,
            }
        )
        .withColumn(
            outcome_col,
            match_rules(
                to_canonical_url(F.col("host")),
                to_canonical_url(F.nullif(stripped_host, "host")),
            ),
        )
        .withColumns(
            {field: F.col(outcome_col)[field] for field in ("rule", "verdict")}
        )
        .drop(outcome_col)
    )
