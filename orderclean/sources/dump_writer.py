"""Writing tables as a SQL dump that the shop's database can load."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderclean.functions.text import instant_text
from orderclean.schema import SPECS, TableSpec

TUPLES_PER_STATEMENT = 1_000
STATEMENTS_PER_FILE = 200
# The first and last line of every dump file: its tables may stand in any order.
FILE_HEAD, FILE_FOOT = "SET FOREIGN_KEY_CHECKS = 0;", "SET FOREIGN_KEY_CHECKS = 1;"


def sql_name(spec: TableSpec) -> str:
    """The table's name in dumps."""
    return spec.dump_name or spec.name.title()


def _literal(column: str, dtype: T.DataType) -> Column:
    """A value as SQL text: digits, money with two decimals, quoted text and instants, NULL for null."""
    if isinstance(dtype, T.StringType):
        escaped = F.replace(F.replace(F.col(column), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
        text = F.concat(F.lit("'"), escaped, F.lit("'"))
    elif isinstance(dtype, T.TimestampNTZType):
        text = F.concat(F.lit("'"), instant_text(column), F.lit("'"))
    else:
        text = F.col(column).cast("string")
    return F.coalesce(text, F.lit("NULL"))


def insert_statements(rows: DataFrame, spec: TableSpec, tuples_per_statement: int = TUPLES_PER_STATEMENT) -> DataFrame:
    """(table_name, statement_no, statement): all rows, copies included, as INSERTs of a bounded number of tuples.

    Every statement is put together by the task that reads its rows, so none of them is shuffled.  It has the
    number of its first row by ``tuples_per_statement``; rows of different tasks have numbers that lie far apart.
    """

    def statement_of(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        first, tuples = parts[0].column(0)[0].as_py(), (text for part in parts for text in part.column(1).to_pylist())
        return pa.RecordBatch.from_pydict({"statement_no": [first // tuples_per_statement], "tuples": [",".join(tuples)]})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, room = [], tuples_per_statement
        for batch in batches:
            while batch.num_rows:
                parts.append(batch.slice(0, room))
                room -= parts[-1].num_rows
                batch = batch.slice(parts[-1].num_rows)
                if not room:
                    yield statement_of(parts)
                    parts, room = [], tuples_per_statement
        if parts:
            yield statement_of(parts)

    values = F.concat(F.lit("("), F.concat_ws(",", *(_literal(c, dtype) for c, dtype in spec.columns)), F.lit(")"))
    numbered = rows.select(F.monotonically_increasing_id().alias("row_no"), values.alias("tuple"))
    joined = numbered.mapInArrow(join, "statement_no bigint, tuples string")
    statement = F.concat(F.lit(f"INSERT INTO `{sql_name(spec)}` VALUES "), F.col("tuples"), F.lit(";"))
    return joined.select(F.lit(sql_name(spec)).alias("table_name"), "statement_no", statement.alias("statement"))


def dump_statements(tables: dict[str, DataFrame]) -> DataFrame:
    """The INSERT statements of all tables; an empty table has none."""
    return reduce(DataFrame.unionByName, [insert_statements(rows, SPECS[name]) for name, rows in tables.items()])


def write_dump_files(statements: DataFrame, folder: str) -> None:
    """Write statements as text files below ``folder``, each with foreign-key checks off first and on last.

    Every task writes the statements it reads; a file is full after ``STATEMENTS_PER_FILE`` of them.
    """

    def lines(texts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([texts], ["value"])

    def fill_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, foot = (lines(pa.array([text])) for text in (FILE_HEAD, FILE_FOOT))
        yield head
        room = STATEMENTS_PER_FILE
        for batch in batches:
            texts = batch.column(0)
            while len(texts):
                if not room:
                    yield foot
                    yield head
                    room = STATEMENTS_PER_FILE
                part, texts = texts[:room], texts[room:]
                yield lines(part)
                room -= len(part)
        yield foot

    filled = statements.select(F.col("statement").alias("value")).mapInArrow(fill_files, "value string")
    filled.write.option("maxRecordsPerFile", STATEMENTS_PER_FILE + 2).text(folder)
