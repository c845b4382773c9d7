"""CSV files held as binary bodies in a DataFrame (drop-folder files, lake objects).

Bodies are parsed with native expressions. A quote character opens a quoted
field only at the field's start; such a field may hold commas, line breaks and
doubled quotes. Elsewhere a quote is an ordinary character. Records end at
``\\n``, ``\\r\\n`` or ``\\r``; blank lines don't count.

Small bodies are parsed in the task that holds the file's row. Larger ones are
cut into chunks that any task can parse: each chunk first reports how it would
change the state of the parser, for every state it may start in; put together
in order, these reports give each chunk its true start state.

Only the distinct column names of a table come back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwell.session import checkpointed

CHUNK_BYTES = 32 << 20

# All repeats are possessive: no field or record is read twice, whatever it holds.
_OPENED = r'"(?:[^"]++|"")*+'
_PLAIN = r'[^",\r\n][^,\r\n]*+'
_CLOSED_FIELD = rf'(?:{_OPENED}"[^,\r\n]*+|{_PLAIN}|)'
_FIELD = rf'(?:{_OPENED}(?:"[^,\r\n]*+)?+|{_PLAIN}|)'
_RECORD = rf'(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+'
_ENDED_RECORD = rf'{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+[\r\n]'

# Parser states at the end of a chunk, each with a text that leads to it:
# at a field's start, inside a plain field, inside quotes, after a quote in a quoted field.
AT_START, IN_PLAIN, IN_QUOTES, AFTER_QUOTE = range(4)
_LEADS_TO = ["", "x", '"', '""']


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def body_lines(content: Column) -> Column:
    """The header and records of a UTF-8 body as texts, blank lines left out (a leading byte-order mark is dropped)."""
    def split(text: Column) -> Column:
        plain = F.filter(F.split(text, r"[\r\n]+"), lambda line: line != "")
        return F.when(F.instr(text, '"') == 0, plain).otherwise(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0)))
    return bound(F.ltrim(F.decode(content, "UTF-8"), F.lit("﻿")), split)


def header_line(lines: Column) -> Column:
    return F.try_element_at(lines, F.lit(1))


def _body_start(content: Column) -> Column:
    """Everything up to the end of the header line."""
    return F.regexp_extract(F.decode(content, "UTF-8"), rf"\A﻿?[\r\n]*+{_RECORD}", 0)


def leading_header_line(content: Column) -> Column:
    """The header line of a body, whatever its length; NULL if there is none."""
    return F.nullif(F.regexp_replace(_body_start(content), r"\A﻿?[\r\n]*+", ""), F.lit(""))


def data_lines(lines: Column) -> Column:
    return F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))


def record_count(lines: Column) -> Column:
    """CSV records after the header line (0 for an empty or header-only body)."""
    return F.greatest(F.size(lines) - 1, F.lit(0)).cast("bigint")


def _unquoted(field: Column) -> Column:
    """A field without its quotes; text after the closing quote stays."""
    inside = F.regexp_extract(field, r'(?s)\A"((?:[^"]++|"")*+)', 1)
    return F.when(field.startswith('"'), F.concat(F.replace(inside, F.lit('""'), F.lit('"')),
                                                  F.substring(field, F.length(inside) + 3, F.length(field)))).otherwise(field)


def fields(line: Column) -> Column:
    """The fields of a CSV line as written, without quotes."""
    quoted_fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1)), _unquoted)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",")).otherwise(quoted_fields)


def field_at(line: Column, position: Column) -> Column:
    """Field at 1-based ``position``, NULL when it is empty or the position is 0 (column absent)."""
    return F.when(position > 0, F.nullif(F.try_element_at(fields(line), position), F.lit("")))


def header_names(line: Column) -> Column:
    """Column names of a header line. A repeated name gets ``.1``, ``.2`` and so on; an empty one is ``Unnamed: <place>``."""
    names = F.transform(bound(line, fields), lambda name, at: F.when(name != "", name).otherwise(
        F.concat(F.lit("Unnamed: "), at.cast("string"))))

    def numbered(names: Column) -> Column:
        def with_number(name: Column, at: Column) -> Column:
            earlier = F.size(F.filter(F.slice(names, F.lit(1), at), lambda other: other == name))
            return F.when(earlier > 0, F.concat_ws(".", name, earlier.cast("string"))).otherwise(name)
        return F.when(F.size(F.array_distinct(names)) == F.size(names), names).otherwise(F.transform(names, with_number))
    return bound(names, numbered)


def table_names(names: Sequence[str], known: Mapping[str, str] | None = None) -> list[str]:
    """Column names for a table: of names that differ only in case, later ones get ``_2``, ``_3`` and so on.

    ``known`` maps header names to the columns that an existing table already gave them; those stay.
    """
    known = known or {}
    taken = {column.lower() for column in known.values()}
    unique = []
    for name in names:
        free, number = known.get(name, name), 1
        while name not in known and (free.lower() in taken or (number > 1 and free in names)):
            number += 1
            free = f"{name}_{number}"
        taken.add(free.lower())
        unique.append(free)
    return unique


def quoted(name: str) -> Column:
    """A column by its exact name, in which a dot is an ordinary character."""
    return F.col("`" + name.replace("`", "``") + "`")


def column_names(bodies: DataFrame, content_col: str, preferred: Sequence[str] = ()) -> tuple[list[str], int]:
    """All distinct header names (``preferred`` ones first, others by place and name), and the size of the largest body."""
    heads = bodies.select(header_names(leading_header_line(F.col(content_col))).alias("names"),
                          F.octet_length(content_col).alias("bytes"))
    seen = (heads.select("bytes", F.posexplode("names").alias("place", "name")).groupBy("name")
            .agg(F.min("place").alias("place"), F.max("bytes").alias("bytes")).collect())
    order = {name: place for place, name in enumerate(preferred)}
    seen.sort(key=lambda row: (order.get(row.name, len(order)), row.place, row.name))
    return [row.name for row in seen], max((row.bytes for row in seen), default=0)


def records(bodies: DataFrame, content_col: str, keep: Sequence[str], largest: int, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per CSV record of each body: ``keep`` columns, ``_header`` (names of its file's columns) and ``_fields``.

    Bodies of more than ``chunk_bytes`` are parsed by many tasks. ``largest`` is the size of the largest body: if none
    is that large, the plan has no steps for them.
    """
    content = F.col(content_col)
    small = bodies.where(F.octet_length(content) <= chunk_bytes) if largest > chunk_bytes else bodies
    lines = small.select(*keep, body_lines(content).alias("_lines"))
    # Names are found before the explode, which would otherwise carry all lines along with each of them.
    parted = lines.select(*keep, header_names(header_line(F.col("_lines"))).alias("_header"),
                          data_lines(F.col("_lines")).alias("_data"))
    rows = parted.select(*keep, "_header", F.explode("_data").alias("_line"))
    if largest > chunk_bytes:
        rows = rows.union(_chunked_records(bodies.where(F.octet_length(content) > chunk_bytes), content, keep, chunk_bytes))
    return rows.select(*keep, "_header", fields(F.col("_line")).alias("_fields"))


def _chunked_records(bodies: DataFrame, content: Column, keep: Sequence[str], chunk_bytes: int) -> DataFrame:
    """``keep, _header, _line`` for every record of large bodies, each chunk of a body parsed by its own task.

    Chunks are cut at any byte, so their text is read as Latin-1, one character per byte, until records are whole.
    """
    started = bodies.select(*keep, content.alias("_content"), F.monotonically_increasing_id().alias("_body"),
                            header_names(leading_header_line(content)).alias("_header"),
                            F.octet_length(_body_start(content)).alias("_skip"))
    last = F.floor((F.octet_length("_content") - F.col("_skip")) / chunk_bytes).cast("int")
    chunks = started.select(*keep, "_header", "_body", "_skip", "_content", F.explode(F.sequence(F.lit(0), last)).alias("_chunk"))
    piece = F.substring("_content", F.col("_skip") + F.col("_chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    chunks = checkpointed(chunks.select(*keep, "_header", "_body", "_chunk", piece.alias("_piece")).repartition("_body", "_chunk"))

    text = F.decode("_piece", "ISO-8859-1")
    ends = chunks.select("_body", "_chunk", F.array(*(_end_state(F.concat(F.lit(lead), text)) for lead in _LEADS_TO)).alias("_ends"))
    in_order = F.array_sort(F.collect_list(F.struct("_chunk", "_ends")))  # a body of 2 GB, the most a row can hold, has few chunks
    states = F.aggregate("_reports", F.array(F.lit(AT_START)),
                         lambda done, report: F.concat(done, F.array(report["_ends"][F.element_at(done, -1)])))
    states = (ends.groupBy("_body").agg(in_order.alias("_reports"))
              .select("_body", F.posexplode(F.slice(states, F.lit(1), F.size("_reports"))).alias("_chunk", "_state")))

    lead = F.array(*map(F.lit, _LEADS_TO))[F.col("_state")]
    # A left join never gathers the chunks themselves for a broadcast.
    led = chunks.join(states, ["_body", "_chunk"], "left").select(
        *keep, "_header", "_body", "_chunk", F.length(lead).alias("_lead"), F.concat(lead, text).alias("_text"))
    split = led.select(*keep, "_header", "_body", "_chunk", "_lead",
                       F.regexp_extract_all("_text", F.lit(rf"\G{_ENDED_RECORD}"), F.lit(0)).alias("_ended"),
                       F.regexp_replace("_text", rf"\A(?:{_ENDED_RECORD})*+", "").alias("_rest"))
    later = F.slice("_ended", F.lit(2), F.greatest(F.size("_ended") - 1, F.lit(0)))
    whole = split.select(*keep, "_header", later.alias("_later")).select(*keep, "_header", F.explode("_later").alias("_line"))

    # The first record to end in a chunk started in an earlier one; the rest after the last goes on in a later one.
    def without_lead(part: Column) -> Column:
        return F.substring(part, F.col("_lead") + 1, F.length(part))
    any_ended = F.size("_ended") > 0
    without_end = r"[\r\n]\z"
    first = F.regexp_replace(without_lead(F.get("_ended", F.lit(0))), without_end, "")
    first = F.when(any_ended, F.struct(F.lit(0).alias("part"), first.alias("text")))
    rest = F.struct(F.lit(1).alias("part"), F.when(any_ended, F.col("_rest")).otherwise(without_lead(F.col("_rest"))).alias("text"))
    parts = split.select(*keep, "_header", "_body", "_chunk", F.array_compact(F.array(first, rest)).alias("_parts"))
    parts = parts.select(*keep, "_header", "_body", "_chunk", F.explode("_parts").alias("_at"))
    earlier = Window.partitionBy("_body").orderBy("_chunk", "_at.part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = parts.withColumn("_record", F.coalesce(F.count_if(F.col("_at.part") == 0).over(earlier), F.lit(0)))
    pieces = F.array_sort(F.collect_list(F.struct("_chunk", "_at.part", "_at.text")))
    joined = (numbered.groupBy("_body", "_record").agg(*(F.first(name).alias(name) for name in [*keep, "_header"]), pieces.alias("_pieces"))
              .select(*keep, "_header", F.array_join(F.transform("_pieces", lambda piece: piece["text"]), "").alias("_line")))
    whole = whole.withColumn("_line", F.regexp_replace("_line", without_end, ""))
    return (whole.union(joined).where("_line != ''")
            .select(*keep, "_header", F.decode(F.encode("_line", "ISO-8859-1"), "UTF-8").alias("_line")))


def _end_state(text: Column) -> Column:
    """The parser's state after a text that starts a field."""
    open_field = F.regexp_replace(text, rf"\A(?:{_CLOSED_FIELD}[,\r\n])*+", "")

    def state(field: Column) -> Column:
        return (F.when(field == "", AT_START).when(field.rlike(rf"\A{_OPENED}\z"), IN_QUOTES)
                .when(field.rlike(rf'\A{_OPENED}"\z'), AFTER_QUOTE).otherwise(IN_PLAIN))
    return bound(open_field, state)
