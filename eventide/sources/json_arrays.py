"""Files that hold one JSON array each, read in parallel however large a file is.

An array can't be cut at any byte, since a comma or bracket may lie inside a string. Spark's text
reader therefore splits a file at closing braces, wherever they are. A first pass over the resulting
chunks notes what each one changes: whether it leaves a string open, how deep it nests, and how many
commas it has at each depth, both for a start inside a string and outside one. Running sums over these
few numbers tell where every chunk starts. A second pass then cuts the elements apart.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.session import new_work_dir
from eventide.sources.documents import accept_repeated_keys, is_json_text, typed_fields
from eventide.sources.schemas import CATALOGUE_FIELDS

_STEP = np.zeros(256, np.int64)
_STEP[list(b"[{")], _STEP[list(b"]}")] = 1, -1
_MARKS = _STEP != 0
_MARKS[list(b'",')] = True

_PLACE = [T.StructField("file", T.StringType()), T.StructField("block", T.LongType())]
_CHUNK = StructType([
    *_PLACE, T.StructField("batch", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("bytes", T.LongType()), T.StructField("quotes", T.LongType()),
    T.StructField("deeper", T.ArrayType(T.LongType())),
    T.StructField("commas", T.ArrayType(T.MapType(T.LongType(), T.LongType())))])
_PART = StructType([
    T.StructField("file", T.StringType()), T.StructField("position", T.LongType()),
    T.StructField("chunk", T.LongType()), T.StructField("text", T.StringType()), T.StructField("closes", T.BooleanType())])


def _marks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the quotes, brackets and commas of a text, their bytes, and whether an odd number of
    quotes stands before each. Quotes behind a backslash are left out."""
    data = np.frombuffer(text, np.uint8)
    at = np.flatnonzero(_MARKS[data])
    if b"\\" in text:
        plain = np.maximum.accumulate(np.where(data == ord("\\"), -1, np.arange(len(data))))
        slashes = np.where(at > 0, at - 1 - plain[at - 1], 0)
        at = at[(data[at] != ord('"')) | (slashes % 2 == 0)]
    found = data[at]
    return at, found, np.cumsum(found == ord('"')) % 2


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of a batch that lie in one block of a file, and note what they change."""
    for number, batch in enumerate(batches):
        file, block, piece = batch.columns
        name = file.dictionary_encode().indices.to_numpy()
        start = block.to_numpy()
        border = np.flatnonzero((np.diff(name) != 0) | (np.diff(start) != 0)) + 1
        bounds = np.concatenate([[0], border, [len(start)]]).astype(np.int32)
        rows = []
        for i, text in zip(bounds, pc.binary_join(pa.ListArray.from_arrays(bounds, piece), "}").cast(pa.binary())):
            text = text.as_py() + b"}"
            _, found, odd = _marks(text)
            row = {"file": file[i].as_py(), "block": int(start[i]), "batch": number, "text": text, "bytes": len(text),
                   "quotes": int((found == ord('"')).sum()), "deeper": [], "commas": []}
            for inside in (0, 1):
                depth = np.cumsum(_STEP[found] * (odd == inside))
                levels = np.unique(depth[(found == ord(",")) & (odd == inside)], return_counts=True)
                row["deeper"].append(int(depth[-1]) if len(depth) else 0)
                row["commas"].append(list(zip(*(x.tolist() for x in levels))))
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_CHUNK))


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut chunks at the commas between elements."""
    for batch in batches:
        for row in batch.to_pylist():
            text = row["text"].encode()
            at, found, odd = _marks(text)
            outside = odd == row["inside"]
            depth = row["depth"] + np.cumsum(_STEP[found] * outside)
            cuts = at[(found == ord(",")) & outside & (depth == 1)].tolist()
            parts = [text[a:b] for a, b in zip([0, *(c + 1 for c in cuts)], [*cuts, len(text)])]
            n = len(parts)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["file"]] * n), pa.array(range(row["before"] + 1, row["before"] + n + 1), pa.int64()),
                pa.array([row["chunk"]] * n, pa.int64()), pa.array(parts, pa.binary()).cast(pa.string()),
                pa.array([False] * (n - 1) + [row["is_last"]])], _PART.names)


def _starts(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Where each chunk starts: inside a string or not, how deep, and after how many elements."""
    order = Window.partitionBy("file").orderBy("block", "batch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    side = F.col("inside").cast("int")

    def earlier(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    starts = (chunks.drop("text").withColumn("inside", earlier(F.col("quotes")) % 2)
              .withColumn("depth", earlier(F.get("deeper", side)))
              .withColumn("before", earlier(F.try_element_at(F.get("commas", side), 1 - F.col("depth"))))
              .withColumn("chunk", F.row_number().over(order).cast("long"))
              .withColumn("is_last", F.lead("block").over(order).isNull())
              .withColumn("total", F.sum("bytes").over(Window.partitionBy("file"))))
    # every piece got its brace back, the last one too, which a file seldom ends with
    added = F.col("is_last") & ~(F.col("length") - F.col("total")).isin(0, len(BOM_UTF8))
    return starts.join(files, "file").select("file", "block", "batch", "chunk", "inside", "depth", "before", "is_last",
                                             added.alias("added"))


def read_json_arrays(spark: SparkSession, path: str, folders: list[str] | None = None,
                     schema: StructType = CATALOGUE_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Split the files below ``path``, each a JSON array, into typed documents and a quarantine.

    Documents carry ``folders`` (text columns from folder names such as ``feed_file=a``), ``position``
    (the element's place in its array, from 1) and the fields of ``schema``. The quarantine has
    ``folders``, ``position``, ``chunk`` and ``text``. It holds the elements that are not objects,
    and the files that are not a single array. These have no position; large ones take several rows,
    numbered by ``chunk``. Files are uncompressed UTF-8; empty ones hold nothing and leave no row.

    A task holds some thousand objects at a time, so only a single element must fit in memory, or a
    stretch without a closing brace. The chunks and elements are written below the shared folder.
    """
    folders = folders or []
    work = new_work_dir(spark, "json-arrays")
    accept_repeated_keys(spark)
    columns = ", ".join(["path string, modificationTime timestamp, length long, content binary",
                         *(f"`{c}` string" for c in folders)])
    files = spark.read.schema(columns).format("binaryFile").load(path).select(
        F.col("_metadata.file_path").alias("file"), "length", *folders)
    pieces = spark.read.text(path, lineSep="}").select("_metadata.file_path", "_metadata.file_block_start", "value")
    # written, since a second scan might split the files elsewhere
    pieces.mapInArrow(_chunks, _CHUNK).write.parquet(f"{work}/chunks")
    chunks = spark.read.schema(_CHUNK).parquet(f"{work}/chunks")
    placed = chunks.select("file", "block", "batch", "text").join(_starts(chunks, files), ["file", "block", "batch"]).withColumn(
        "text", F.when(F.col("added"), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text")))

    parts = placed.select("file", "chunk", "text", "inside", "depth", "before", "is_last").mapInArrow(_elements, _PART)
    whole = parts.groupBy("file", "position").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("chunk", "text")))["text"], "").alias("text"),
        F.max("closes").alias("closes"))
    opens = F.col("position") == 1
    inner = F.when(opens, F.regexp_replace("text", r"^[ \t\r\n]*\[", "")).otherwise(F.col("text"))
    inner = F.when(F.col("closes"), F.regexp_replace(inner, r"\][ \t\r\n]*$", "")).otherwise(inner)
    framed = (~opens | F.col("text").rlike(r"^[ \t\r\n]*\[")) & (~F.col("closes") | F.col("text").rlike(r"\][ \t\r\n]*$"))
    nothing = opens & F.col("closes") & F.col("text").rlike(r"^[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*$")
    whole.select("file", "position", inner.alias("text"), framed.alias("framed"), nothing.alias("nothing")).select(
        "file", "position", "text", "nothing", (F.col("framed") & is_json_text(F.col("text"), None)).alias("is_value"),
        is_json_text(F.col("text")).alias("is_object")).write.parquet(f"{work}/elements")
    elements = spark.read.parquet(f"{work}/elements")

    arrays = elements.groupBy("file").agg(F.bool_and(F.col("is_value") | F.col("nothing")).alias("is_array"))
    files = files.drop("length").join(arrays, "file")
    found = elements.where("not nothing").join(files.where("is_array"), "file")
    documents = found.where("is_object").select(*folders, "position", *typed_fields(F.col("text"), schema))
    plain = F.from_json(F.concat(F.lit("["), "text", F.lit("]")), "array<string>")[0]
    none = F.lit(None).cast("long")
    broken = files.where("not is_array").join(placed.select("file", "chunk", "text"), "file")
    quarantine = found.where("not is_object").select(*folders, "position", none.alias("chunk"), plain.alias("text")).unionByName(
        broken.select(*folders, none.alias("position"), "chunk", "text"))
    return documents, quarantine
