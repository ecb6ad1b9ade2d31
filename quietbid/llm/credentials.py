"""Finding and masking credentials, in built-in expressions only.

Some patterns prove a leak on their own. Others, such as a user name, a host or an opaque string,
mean something only together: they are reported when a secret and something that it unlocks lie
anywhere in one scope, that is, one paragraph or configuration section.

The parts of a credential never span documents, so their interval join is a sort and a sweep inside
the row. Nothing is shuffled, and a text with n parts takes n log n steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    reverse,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from quietbid.llm.columns import bind_once, make_struct, prefix_scan, text_or_empty
from quietbid.llm.documents import replace_text

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_END = "scope end"
# No text is longer than this, so only the end of a scope keeps parts apart.
DEFAULT_MAX_DISTANCE = 2**31 - 1
MASK = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """A kind of span. Its value is group 1 of ``pattern``, which must end the match.

    A ``weak`` one needs a partner and is reported as its value. Any other is reported as its whole match.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    weak: bool = True


def _build_assignment_pattern(names: str, value: str = r"[A-Za-z0-9+/_.=-]+") -> str:
    return rf"""(?i:{names})["']?\x20*[:=]\x20*["']?({value})"""


_BASE64 = "[A-Za-z0-9+/_-]"
_MIXED_CASE_AND_DIGITS = "".join(
    f"(?={_BASE64}*{needed})" for needed in ("[A-Z]", "[a-z]", "[0-9]")
)
_URL_FIELD = r"[\w.~%!$&*+=-]"

# Spans that start together are ordered as listed here.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _build_assignment_pattern("password|passwd|secret|token|api_?key"),
        min_length=6,
        weak=False,
    ),
    CredentialPattern("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", weak=False),
    CredentialPattern("hex", SECRET, "([0-9a-f]{24,})", weak=False),
    CredentialPattern("session_id", IDENTIFIER, "(ASIA[A-Z0-9]{16,})"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        _build_assignment_pattern(
            "(?:client|key|app)_?id|user_?name|user|uid|login", r"[\w.@+-]+"
        ),
        2,
    ),
    CredentialPattern(
        "url_user", IDENTIFIER, f"://({_URL_FIELD}++)(?=:{_URL_FIELD}++@)"
    ),
    CredentialPattern(
        "url_host",
        ENDPOINT,
        rf"://(?:{_URL_FIELD}*+:?{_URL_FIELD}*+@)?([\w.-]*\w(?::\d+)?)",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _build_assignment_pattern(
            "hostname|host|server|endpoint", r"[\w.-]++(?!://)(?::\d+)?"
        ),
        3,
    ),
    CredentialPattern(
        "url_password", SECRET, f"://{_URL_FIELD}*+:({_URL_FIELD}++)(?=@)"
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        _build_assignment_pattern(
            "(?<![a-z])(?:pwd|passphrase|pass|key|auth)", r"[\w+/.=!@#$%^&*-]+"
        ),
        6,
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        f"(?<![.A-Za-z0-9+/_-])(?={_BASE64}{{24}}){_MIXED_CASE_AND_DIGITS}({_BASE64}+={{0,2}})",
    ),
    CredentialPattern("break", SCOPE_END, r"(\n)(?=[\x20\t\r]*+\n|\[[\w .-]++\]|---)"),
)
STRONG_KINDS = tuple(part.kind for part in CREDENTIAL_PATTERNS if not part.weak)


def find_credentials(docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` and ``weak``.

    Positions count code points from 0 and exclude the end. Partners lie anywhere in one scope, unless
    a ``reach`` is given to limit the code points between them. An ``assign`` span starts at its keyword.
    A null or empty text has no spans, texts of any length are searched whole, repeated rows each
    get a row, and no rows give no rows.
    """

    def reported(span: Column) -> Column:
        return span.withField(
            "start", when(span["weak"], span["start"]).otherwise(span["match_start"])
        )

    spans = sort_array(
        transform(_find_credential_spans(text_or_empty(), reach), reported)
    )
    public = transform(
        spans,
        lambda span: make_struct(
            **{name: span[name] for name in ("kind", "start", "end", "weak")}
        ),
    )
    return docs.select("doc_id", public.alias("spans"))


def mask_credentials(
    docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE, mask: str = MASK
) -> DataFrame:
    """All rows of ``docs``, with ``mask`` for each run of overlapping values. Null texts stay null."""

    def masked(found: Column) -> Column:
        # Cutting bytes takes no search for the n-th code point.
        spans, content = found["spans"], found["content"]

        def between(start: Column, end: Column) -> Column:
            start = coalesce(start, lit(0))
            return substring(content, start + 1, end - start).cast("string")

        def assemble(covered: Column) -> Column:
            def up_to(span: Column, i: Column) -> Column:
                opens_run = (i == 0) | (span["byte_start"] > get(covered, i - 1))
                return when(
                    opens_run,
                    concat(between(get(covered, i - 1), span["byte_start"]), lit(mask)),
                )

            rest = between(array_max(covered), length(content))
            return concat(array_join(transform(spans, up_to), ""), rest)

        return bind_once(prefix_scan(spans["byte_end"], greatest), assemble)

    found = make_struct(
        spans=_find_credential_spans(text_or_empty("doc.text"), reach),
        content=col("doc.text").cast("binary"),
    )
    return replace_text(docs.select(struct("*").alias("doc")), bind_once(found, masked))


def _find_credential_spans(text: Column, reach: int) -> Column:
    """The values of the reported spans in order. Most texts hold no secret and are not searched for its partners."""
    leads = [
        part for part in CREDENTIAL_PATTERNS if not part.weak or part.role == SECRET
    ]
    partners = [part for part in CREDENTIAL_PATTERNS if part not in leads]

    def complete(found: Column) -> Column:
        candidates = bind_once(
            sort_array(concat(found, _find_all_matches(text, partners))),
            _drop_overlapping_weak_matches,
        )
        linked = bind_once(
            candidates, lambda parts: _drop_unpaired_weak_matches(parts, reach)
        )
        return when(array_contains(found["role"], SECRET), linked).otherwise(
            sort_array(found)
        )

    return bind_once(_find_all_matches(text, leads), complete)


def _find_all_matches(text: Column, parts: Sequence[CredentialPattern]) -> Column:
    return flatten(array_compact(array(*(_find_matches(text, part) for part in parts))))


def _find_matches(text: Column, part: CredentialPattern) -> Column:
    """The leftmost non-overlapping matches, or null. A match ends where the gaps and matches so far add up to."""
    pattern = lit(part.pattern)

    def span(match: Column) -> Column:
        value = match["value"]
        end = match["end"]
        byte_end = match["byte_end"]
        return make_struct(
            start=end - length(value),
            order=lit(CREDENTIAL_PATTERNS.index(part)),
            end=end,
            byte_start=byte_end - octet_length(value),
            byte_end=byte_end,
            kind=lit(part.kind),
            role=lit(part.role),
            weak=lit(part.weak),
            match_start=end - length(match["whole"]),
        )

    def placed(values: Column, wholes: Column, strides: Column) -> Column:
        ends = prefix_scan(transform(strides, lambda stride: length(stride)))
        byte_ends = prefix_scan(transform(strides, lambda stride: octet_length(stride)))
        fields = "value: string, whole: string, end: int, byte_end: int"
        matches = arrays_zip(values, wholes, ends, byte_ends).cast(
            f"array<struct<{fields}>>"
        )
        return transform(
            F.filter(matches, lambda match: length(match["value"]) >= part.min_length),
            span,
        )

    def located(values: Column, wholes: Column) -> Column:
        strides = zip_with(
            split(text, pattern), wholes, lambda gap, whole: concat(gap, whole)
        )
        return bind_once(strides, lambda bound: placed(values, wholes, bound))

    whole_matches = regexp_extract_all(text, pattern, 0)
    return bind_once(
        regexp_extract_all(text, pattern, 1),
        lambda values: when(
            size(values) > 0,
            bind_once(whole_matches, lambda wholes: located(values, wholes)),
        ),
    )


def _drop_overlapping_weak_matches(parts: Column) -> Column:
    """Drop a weak part that starts inside an earlier part, so that no string is its own partner."""

    def unshadowed(covered: Column) -> Column:
        return F.filter(
            parts,
            lambda part, i: ~part["weak"]
            | (i == 0)
            | (part["start"] >= get(covered, i - 1)),
        )

    return bind_once(prefix_scan(parts["end"], greatest), unshadowed)


def _drop_unpaired_weak_matches(parts: Column, reach: int) -> Column:
    """Keep certain parts, and weak ones that the interval join gives a partner from the other side."""

    def interval(part: Column, scope: Column) -> Column:
        # Scopes are laid out further apart than anything can reach.
        origin = shiftleft(scope, 32)
        return make_struct(
            start=origin + part["start"], end=origin + part["end"], role=part["role"]
        )

    def sweep(intervals: Column) -> Column:
        return make_struct(
            secret=_has_nearby_role(intervals, [SECRET], reach),
            lock=_has_nearby_role(intervals, [IDENTIFIER, ENDPOINT], reach),
        )

    def reported(near: Column) -> Column:
        def has_partner(part: Column, i: Column) -> Column:
            return when(part["role"] == SECRET, get(near["lock"], i)).otherwise(
                get(near["secret"], i)
            )

        return F.filter(
            parts,
            lambda part, i: ~part["weak"]
            | (part["role"] != SCOPE_END) & has_partner(part, i),
        )

    scopes = prefix_scan(
        transform(parts, lambda part: (part["role"] == SCOPE_END).cast("long"))
    )
    return bind_once(bind_once(zip_with(parts, scopes, interval), sweep), reported)


def _has_nearby_role(intervals: Column, roles: Sequence[str], reach: int) -> Column:
    """For intervals sorted by start: whether one with any of ``roles`` lies within ``reach`` of each."""

    def edges(name: str) -> Column:
        return transform(
            intervals, lambda other: when(other["role"].isin(*roles), other[name])
        )

    last_end = prefix_scan(edges("end"), greatest)
    next_start = reverse(prefix_scan(reverse(edges("start")), least))
    gaps_before = zip_with(intervals, last_end, lambda own, end: own["start"] - end)
    gaps_after = zip_with(intervals, next_start, lambda own, start: start - own["end"])
    return zip_with(
        gaps_before, gaps_after, lambda before, after: least(before, after) <= reach
    )
