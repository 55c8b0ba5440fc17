"""Finding and redacting secrets, including those that only their surroundings give away.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
reported wherever they match. Weak ones, such as a user name, a URL or a bare run of base64, are
reported only if an interval join finds a complementary part close by in the same scope, which is
a paragraph or a section of a settings file. Everything is built from SQL functions.
"""

from functools import reduce
from operator import or_
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    encode,
    explode,
    floor,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from reelmart.llm.documents import row_identity_key
from reelmart.operators.joins import lookup_join
from reelmart.session import materialize

MAX_PAIR_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class SecretPattern(NamedTuple):
    """A pattern, matched leftmost and without overlap. Matches that fail ``check`` are dropped.

    A bare kind matches a run of at least 20 base64 characters. Any other match has ":" or "=".
    """

    name: str
    role: str
    pattern: str
    check: str = ""
    is_strong: bool = False
    is_bare: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_UNQUOTED_CHAR = r"""[^\s"'<>;,]"""
# Java looks listed characters up in one table, which is several times as fast as testing ranges.
_BASE64_CHARS = f"{ascii_letters}{digits}+/"
_LONG_BASE64_RUN_PATTERN = f"[^{_BASE64_CHARS}][{_BASE64_CHARS}]{{20,}}"
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}+",
        check=f"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{6}}",
        is_strong=True,
    ),
    SecretPattern(
        "access", "identifier", "AKIA[A-Z0-9]{16,}", is_strong=True, is_bare=True
    ),
    SecretPattern("hex", "secret", "[0-9a-f]{24,}", is_strong=True, is_bare=True),
    SecretPattern(
        "userinfo",
        "secret",
        r"(?<=://)[^\s:/@]{1,128}:[^\s/@]{1,256}(?=@)",
        is_strong=True,
    ),
    SecretPattern(
        "phrase",
        "secret",
        rf"(?i:pass(?:word|wd|phrase|code)?|pwd|_key){_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}{{3,}}",
    ),
    SecretPattern(
        "base64",
        "secret",
        "[A-Za-z0-9+/]{32,}={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z]).*[0-9]",
        is_bare=True,
    ),
    SecretPattern(
        "login",
        "identifier",
        rf"(?i:user(?:_?name)?|login|(?:user|client|account|app)[_\x20]?id){_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}{{2,}}",
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        rf"(?:\b[a-z][a-z0-9+]{{1,15}}://|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}){_UNQUOTED_CHAR}+",
    ),
)
# A scope ends at a blank line and before a line such as "[production]" or "---".
_SCOPE_DELIMITER = SecretPattern(
    "scope_end", "none", r"\n(?=[\x20\t\r]*\n|\[[^\]\n]{1,80}\]\r?\n|---)"
)
_SCAN_PATTERNS = (*SECRET_PATTERNS, _SCOPE_DELIMITER)
_SPAN_COLUMNS = ("start", "rank", "end", "kind", "role", "credential")


def find_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Per row of ``doc_id, text``: its ``doc_id`` and ``secrets``, the spans to report, in order.

    A span has ``start`` and exclusive ``end`` in code points, its ``kind``, that kind's ``rank`` in
    ``KINDS`` and its ``role``. A secret is linked to the identifiers and endpoints of its scope
    that are at most ``reach`` characters away. Linked spans share a ``credential``, the start of
    their nearest secret, the earlier of two; for a strong span that stands alone it is null.

    Every row comes back, repeated ones and those with a null id too. A null or empty text has no
    spans. Other columns are ignored.
    """
    spans = _find_reportable_spans(docs.filter(_may_contain_secret()), reach)
    found = spans.groupBy("doc").agg(
        sort_array(collect_list(struct(*_SPAN_COLUMNS))).alias("spans")
    )
    listed = lookup_join(
        docs.select(row_identity_key().alias("doc")), found, ["doc"], "left"
    )
    return listed.select("doc.doc_id", coalesce("spans", array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, reach: int = MAX_PAIR_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace in ``text`` each span of ``find_secrets``; spans that touch share one placeholder.

    All rows and other columns stay as they are, and a null text stays null. Texts in which no
    secret can stand, which are nearly all, are not shuffled.
    """
    suspects = materialize(docs.filter(_may_contain_secret()))
    rows = suspects.select(
        row_identity_key().alias("doc"),
        struct("*").alias("row"),
        encode("text", "UTF-8").alias("utf8"),
    ).withColumn("row", col("row").withField("text", lit("")))
    joined = lookup_join(
        rows,
        _get_unredacted_ranges(_find_reportable_spans(suspects, reach)),
        ["doc"],
        "left",
    )

    # Cutting at bytes takes constant time, whereas a character must be counted to from the start.
    def between(start: Column, end: Column) -> Column:
        return substring("utf8", start + 1, end - start).cast("string")

    kept = transform(
        "stretches", lambda stretch: between(stretch["start"], stretch["end"])
    )
    rest = between(zeroifnull("last_end"), length("utf8"))
    text = concat_ws(placeholder, kept, rest)
    redacted = joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    return docs.filter(~_may_contain_secret()).union(redacted)


def _may_contain_secret() -> Column:
    """Whether a text could have a span to report, which takes a strong match or a secret.

    The patterns run only on texts with the separator or long run that they need, which is much
    cheaper to look for.
    """
    text = col("text")
    telling = [
        kind for kind in SECRET_PATTERNS if kind.is_strong or kind.role == "secret"
    ]
    has_named = reduce(
        or_, (text.rlike(kind.pattern) for kind in telling if not kind.is_bare)
    )
    has_bare = reduce(
        or_, (text.rlike(kind.pattern) for kind in telling if kind.is_bare)
    )
    has_separator = text.contains(":") | text.contains("=")
    has_long_run = concat(lit(" "), text).rlike(_LONG_BASE64_RUN_PATTERN)
    return ((has_separator & has_named) | (has_long_run & has_bare)).eqNullSafe(True)


def _find_reportable_spans(docs: DataFrame, reach: int) -> DataFrame:
    parts = materialize(_assign_scopes(_find_matches(docs)))
    linked = parts.join(
        _link_credential_parts(parts, reach), ["doc", "rank", "start"], "left"
    )
    return linked.filter(col("is_strong") | col("credential").isNotNull())


def _find_matches(docs: DataFrame) -> DataFrame:
    """Every match that passes its check, placed by adding up the matches and gaps before it."""
    per_kind = [
        arrays_zip(
            split("text", kind.pattern).alias("gap"),
            regexp_extract_all("text", lit(kind.pattern), 0).alias("found"),
        )
        for kind in _SCAN_PATTERNS
    ]
    kinds = posexplode(array(*per_kind)).alias("rank", "pieces")
    lists = docs.select(row_identity_key().alias("doc"), kinds)
    pieces = lists.select("doc", "rank", posexplode("pieces").alias("number", "piece"))
    found = col("piece.found")
    step = concat("piece.gap", "piece.found")
    passes = [
        (col("rank") == n) & found.rlike(kind.check)
        for n, kind in enumerate(_SCAN_PATTERNS)
    ]
    measured = pieces.filter(found.isNotNull()).select(
        "doc",
        "rank",
        "number",
        reduce(or_, passes).alias("passes"),
        length(found).alias("size"),
        length(step).alias("step"),
        octet_length(found).alias("byte_size"),
        octet_length(step).alias("byte_step"),
    )
    so_far = Window.partitionBy("doc", "rank").orderBy("number")
    end, byte_end = (
        F.sum(name).over(so_far).cast("int") for name in ("step", "byte_step")
    )

    def of_kind(field: str) -> Column:
        return lit([getattr(kind, field) for kind in _SCAN_PATTERNS])[col("rank")]

    by_document = measured.distinct().repartition("doc")
    placed = by_document.select(
        "doc",
        "rank",
        "passes",
        of_kind("name").alias("kind"),
        of_kind("role").alias("role"),
        of_kind("is_strong").alias("is_strong"),
        (end - col("size")).alias("start"),
        end.alias("end"),
        (byte_end - col("byte_size")).alias("byte_start"),
        byte_end.alias("byte_end"),
    )
    return placed.filter("passes").drop("passes")


def _assign_scopes(matches: DataFrame) -> DataFrame:
    """The parts with the number of their scope. A weak match inside another part is no part."""
    in_order = Window.partitionBy("doc").orderBy("start", "rank")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    ends_scope = col("kind") == _SCOPE_DELIMITER.name
    stands_out = col("end") > zeroifnull(F.max("end").over(earlier))
    marked = matches.withColumns(
        {
            "scope": count_if(ends_scope).over(earlier),
            "is_part": ~ends_scope & (col("is_strong") | stands_out),
        }
    )
    return marked.filter("is_part").drop("is_part")


def _link_credential_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The ``credential`` of every part that has a complementary one within reach.

    Two parts meet in the bin that holds the start of the later one. Matches of a kind do not
    overlap, so a bin holds few of them however many the document has.
    """
    width = reach + 1
    part = struct("rank", "start", "end", (col("role") == "secret").alias("is_secret"))
    reached = sequence(floor(col("end") / width), floor((col("end") + reach) / width))
    first = parts.select("doc", "scope", explode(reached).alias("bin"), part.alias("a"))
    starting_bin = floor(col("start") / width).alias("bin")
    later = parts.select("doc", "scope", starting_bin, part.alias("b"))
    a, b = col("a"), col("b")
    distance = b["start"] - a["end"]
    links = first.join(later, ["doc", "scope", "bin"]).filter(
        distance.between(0, reach) & (a["is_secret"] != b["is_secret"])
    )
    secret = when(a["is_secret"], a["start"]).otherwise(b["start"])
    link = struct(distance.alias("distance"), secret.alias("secret")).alias("link")
    ends = links.select("doc", link, inline(array(a, b)))
    return ends.groupBy("doc", "rank", "start").agg(
        F.min("link")["secret"].alias("credential")
    )


def _get_unredacted_ranges(spans: DataFrame) -> DataFrame:
    """Per document, the byte ranges ahead of each run of touching spans, and the last run's end."""
    in_order = Window.partitionBy("doc").orderBy("start", "rank")
    covered = F.max("byte_end").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    stretch = when(
        covered.isNull() | (covered < col("byte_start")),
        struct(zeroifnull(covered).alias("start"), col("byte_start").alias("end")),
    )
    return (
        spans.select("doc", "byte_end", stretch.alias("stretch"))
        .groupBy("doc")
        .agg(
            sort_array(collect_list("stretch")).alias("stretches"),
            F.max("byte_end").alias("last_end"),
        )
    )
