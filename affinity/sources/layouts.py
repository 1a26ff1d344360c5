"""Input text file layouts, used to parse valid lines and reject malformed ones.

Parsing works on batch or streaming DataFrames with ``line_no`` and ``line`` columns. Nothing is trimmed
or repaired: a line either matches its layout exactly or is rejected with a reason. Spark's CSV
reader cannot guarantee this because, with column pruning, it validates only the columns a query reads.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.reporting import show_report

ID_PATTERN = "[0-9]{1,18}"
INT_PATTERN = "[0-9]{1,9}"
RATING_PATTERN = "[0-9]+(?:[.][0-9]+)?"
# Possessive quantifiers keep the regex engine from recursing once per character of a long title.
CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'

EMPTY_LINE = "empty line"
WRONG_FIELD_COUNT = "wrong field count"
BROKEN_QUOTING = "broken quoting"


class MalformedInput(ValueError):
    """Raised when a strict load encounters a line that would otherwise be quarantined."""


@dataclass(frozen=True)
class Field:
    """An input field. Its text must match ``pattern``, if set; ``convert`` parses it to the target type."""

    name: str
    pattern: str | None = None
    convert: Callable[[Column], Column] = lambda text: text


@dataclass(frozen=True)
class Layout:
    """Schema and parsing rules for one type of delimited file.

    ``table`` is the name of its raw lines table in a data folder, and ``usual_file`` is the default
    name for a single file. With ``open_ended``, lines may have extra trailing fields; those
    from offset ``flags_from`` onward are kept as ``genre_flags``.
    """

    table: str
    usual_file: str
    separator: str
    fields: tuple[Field, ...]
    optional_fields: tuple[Field, ...] = ()
    open_ended: bool = False
    flags_from: int | None = None
    has_header: bool = False
    quoted: bool = False

    @property
    def places(self) -> tuple[str, ...]:
        """Candidate input paths relative to the data folder, in order of preference."""
        return f"{self.table}.parquet", self.table, self.usual_file

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse valid lines into typed columns, keeping the source metadata columns."""
        parts = F.col("_parts")
        columns = {
            field.name: field.convert(F.get(parts, offset))
            for offset, field in enumerate(self.fields + self.optional_fields)
        }
        if self.flags_from is not None:
            columns["genre_flags"] = F.slice(parts, self.flags_from + 1, F.size(parts))
        valid_lines = lines.filter(self._is_record() & self._matches())
        return (
            valid_lines.withColumn("_parts", self._split())
            .withColumns(columns)
            .drop("_parts", "line")
        )

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return the raw malformed lines with a ``reason`` column."""
        return lines.filter(self._is_record() & ~self._matches()).withColumn(
            "reason", self._fault()
        )

    def reason(self) -> Column:
        """Return a line's rejection reason, or null for valid lines and headers."""
        return F.when(self._is_record() & ~self._matches(), self._fault())

    def _is_record(self) -> Column:
        return F.col("line_no") != 1 if self.has_header else F.lit(True)

    def _matches(self) -> Column:
        """Validate the whole line with one regex, so that only failing lines need per-field checks."""
        separator = re.escape(self.separator)
        default_pattern = CSV_FIELD_PATTERN if self.quoted else f"[^{separator}]*+"
        fields_pattern = separator.join(
            field.pattern or default_pattern for field in self.fields
        )
        return _full_match(
            F.col("line"),
            fields_pattern + (f"(?:{separator}.*)?" if self.open_ended else ""),
        )

    def _split(self) -> Column:
        if self.quoted:
            return F.regexp_extract_all(
                F.concat(F.lit(","), "line"), F.lit(f",({CSV_FIELD_PATTERN})")
            )
        return F.split("line", re.escape(self.separator), -1)

    def _fault(self) -> Column:
        line = F.col("line")
        parts = self._split()
        num_fields = len(self.fields)
        reason = F.when(line == "", EMPTY_LINE)
        if self.quoted:
            has_valid_quoting = _full_match(
                line, f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+"
            )
            reason = reason.when(~has_valid_quoting, BROKEN_QUOTING)
        has_wrong_field_count = (
            F.size(parts) < num_fields
            if self.open_ended
            else F.size(parts) != num_fields
        )
        reason = reason.when(has_wrong_field_count, WRONG_FIELD_COUNT)
        for offset, field in enumerate(self.fields):
            if field.pattern:
                is_valid = _full_match(F.get(parts, offset), field.pattern)
                reason = reason.when(~is_valid, f"bad {field.name}")
        return reason


def require_no_rejects(rejects: DataFrame) -> None:
    """Raise ``MalformedInput`` for the first rejected line, if any."""
    location_cols = [
        name for name in ("file_name", "line_no") if name in rejects.columns
    ]
    first_reject = rejects.orderBy(*location_cols).first()
    if first_reject:
        location = ":".join(str(first_reject[name]) for name in location_cols)
        raise MalformedInput(f"line {location}: {first_reject.reason}")


def report_rejects(layout: Layout, rejects: DataFrame) -> None:
    """Print the number of rejected lines for each reason."""
    show_report(
        f"Set aside from {layout.table}",
        rejects.groupBy("reason").count().orderBy("reason"),
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?s)\A{pattern}\z")


def _numeric_field(name: str, pattern: str, data_type: str) -> Field:
    return Field(name, pattern, lambda text: text.try_cast(data_type))


def _try_parse_timestamp(text: Column) -> Column:
    return F.when(_full_match(text, ID_PATTERN), text.try_cast("long"))


def _unquote(text: Column) -> Column:
    inner = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(
        text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(text)


def _split_names(text: Column) -> Column:
    names = _unquote(text)
    return F.when(names == "", F.array()).otherwise(F.split(names, r"\|", -1))


_USER_ID = _numeric_field("user_id", ID_PATTERN, "long")
_MOVIE_ID = _numeric_field("movie_id", ID_PATTERN, "long")
_RATING_FIELDS = (
    _USER_ID,
    _MOVIE_ID,
    _numeric_field("rating", RATING_PATTERN, "double"),
    Field("rated_at", convert=_try_parse_timestamp),
)

TAB_RATINGS = Layout("rating_tab_lines", "u.data", "\t", _RATING_FIELDS)
CSV_RATINGS = Layout(
    "rating_csv_lines", "ratings.csv", ",", _RATING_FIELDS, has_header=True
)
PIPE_MOVIES = Layout(
    "movie_pipe_lines",
    "u.item",
    "|",
    (_MOVIE_ID, Field("title")),
    optional_fields=(Field("release_date"), Field("video_date"), Field("url")),
    open_ended=True,
    flags_from=5,
)
CSV_MOVIES = Layout(
    "movie_csv_lines",
    "movies.csv",
    ",",
    (
        _MOVIE_ID,
        Field("title", convert=_unquote),
        Field("genre_list", convert=_split_names),
    ),
    has_header=True,
    quoted=True,
)
USERS = Layout(
    "user_lines",
    "u.user",
    "|",
    (
        _USER_ID,
        _numeric_field("age", INT_PATTERN, "int"),
        Field("sex"),
        Field("occupation"),
        Field("zip_code"),
    ),
)
GENRES = Layout(
    "genre_lines",
    "u.genre",
    "|",
    (Field("genre"), _numeric_field("genre_idx", INT_PATTERN, "long")),
    open_ended=True,
)
