"""Cutting cleaned records into chunks.

Title and abstract are whole chunks 0 and 1.  The body is cut into pieces of
about ``size`` code points that end at a sentence end:

* from ``s = 0`` while ``s < L``: if at most ``size`` characters remain the
  piece is ``[s, L)``; otherwise it ends just after the rightmost '.', '!' or
  '?' at an index in ``[max(s + size - 99, s + 1), s + size]``, or at
  ``s + size`` when there is none;
* the piece is stripped and kept only if longer than 50 characters (offsets
  stay those before the strip); kept pieces are numbered 2, 3, ...;
* the next start is ``max(s + size - overlap, end)``, so pieces never overlap,
  and an overlap below 98 can skip text between pieces.

When the next start is always the previous end, the tiling is one regular
expression evaluated in the JVM.  Otherwise an ``aggregate`` fold walks the
body.  Both are per-row expressions: chunking never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip, word_count

DEFAULT_CHUNK_SIZE = 1000
DEFAULT_OVERLAP = 200
MIN_CHUNK_CHARS = 50
LOOKBACK = 99

CHUNK_COLUMNS = ("ingest_seq", "chunk_index", "chunk_type", "chunk_text", "start_position",
                 "end_position", "word_count")

_PIECE = "struct<start_position:int,end_position:int>"


def _lookback_low(size: int) -> int:
    return max(size - LOOKBACK, 1)


def tiles_without_gaps(size: int, overlap: int) -> bool:
    """True when every next start equals the previous piece's end."""
    return overlap >= max(0, min(LOOKBACK - 1, size - 2))


def tiling_regex(size: int) -> str:
    low = _lookback_low(size)
    return rf"(?s)(?:.{{1,{size}}}\z|.{{{low},{size}}}[.!?]|.{{{size}}})"


def _pieces_by_regex(body: str, size: int) -> Column:
    """Array of (start, end) pieces, from a regex whose matches tile the body."""
    pattern = tiling_regex(size).replace("\\", "\\\\")  # SQL literals unescape backslashes
    matches = f"regexp_extract_all({body}, '{pattern}', 0)"
    return F.expr(
        f"""aggregate({matches},
                 named_struct('pos', 0, 'out', cast(array() as array<{_PIECE}>)),
                 (acc, m) -> named_struct(
                     'pos', acc.pos + length(m),
                     'out', array_append(acc.out, named_struct(
                         'start_position', acc.pos, 'end_position', acc.pos + length(m)))),
                 acc -> acc.out)""")


def _pieces_by_fold(body: str, size: int, overlap: int) -> Column:
    """Array of (start, end) pieces by walking the body with an ``aggregate`` fold."""
    n = f"length({body})"
    low_idx = f"greatest(acc.s + {size} - {LOOKBACK}, acc.s + 1)"
    window = f"substring({body}, {low_idx} + 1, acc.s + {size} - {low_idx} + 1)"
    found = f"length(regexp_extract({window}, '(?s)^.*[.!?]', 0))"
    end = (f"IF({n} - acc.s <= {size}, {n}, "
           f"IF({found} > 0, {low_idx} + {found}, acc.s + {size}))")
    step = max(size - overlap, _lookback_low(size) + 1, 1)
    steps = f"sequence(0, CAST({n} / {step} AS INT) + 1)"
    return F.expr(
        f"""aggregate({steps},
                 named_struct('s', 0, 'out', cast(array() as array<{_PIECE}>)),
                 (acc, i) -> IF(acc.s >= {n}, acc,
                     element_at(transform(array({end}), e -> named_struct(
                         's', greatest(acc.s + {size} - {overlap}, e),
                         'out', array_append(acc.out, named_struct(
                             'start_position', acc.s, 'end_position', e)))), 1)),
                 acc -> acc.out)""")


def body_pieces(body: str = "full_text", size: int = DEFAULT_CHUNK_SIZE,
                overlap: int = DEFAULT_OVERLAP) -> Column:
    """Kept body chunks of a body column: array of structs with text, offsets and index."""
    if tiles_without_gaps(size, overlap):
        pieces = _pieces_by_regex(body, size)
    else:
        pieces = _pieces_by_fold(body, size, overlap)
    with_text = F.transform(pieces, lambda p: F.struct(
        p["start_position"].alias("start_position"),
        p["end_position"].alias("end_position"),
        strip(F.substring(F.col(body), p["start_position"] + 1,
                          p["end_position"] - p["start_position"])).alias("chunk_text")))
    kept = F.filter(with_text, lambda p: F.length(p["chunk_text"]) > MIN_CHUNK_CHARS)
    return F.transform(kept, lambda p, i: F.struct(
        (i + 2).cast("int").alias("chunk_index"),
        F.lit("content").alias("chunk_type"),
        p["chunk_text"].alias("chunk_text"),
        p["start_position"].cast("int").alias("start_position"),
        p["end_position"].cast("int").alias("end_position")))


def field_pieces() -> Column:
    """Title chunk 0 and abstract chunk 1, each whole, when non-empty."""
    def piece(index: int, kind: str, c: str) -> Column:
        return F.struct(F.lit(index).cast("int").alias("chunk_index"),
                        F.lit(kind).alias("chunk_type"),
                        F.col(c).alias("chunk_text"),
                        F.lit(0).cast("int").alias("start_position"),
                        F.length(F.col(c)).cast("int").alias("end_position"))
    return F.filter(F.array(piece(0, "title", "title"), piece(1, "abstract", "abstract")),
                    lambda p: p["chunk_text"] != "")


def _explode_chunks(df: DataFrame, pieces: Column, keep: tuple[str, ...]) -> DataFrame:
    out = (df.select(*keep, F.inline(pieces))
           .withColumn("word_count", word_count(F.col("chunk_text"))))
    return out


def chunk_cleaned(cleaned: DataFrame, size: int = DEFAULT_CHUNK_SIZE, overlap: int = DEFAULT_OVERLAP,
                  fields: bool = True, body: bool = True,
                  keep: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
    """Chunks of cleaned records (columns title, abstract, full_text); null bodies give none."""
    parts = []
    if fields:
        parts.append(field_pieces())
    if body:
        parts.append(body_pieces("full_text", size, overlap))
    pieces = parts[0] if len(parts) == 1 else F.concat(*parts)
    src = cleaned.where(F.col("full_text").isNotNull())
    return _explode_chunks(src, pieces, keep).select(*keep, *CHUNK_COLUMNS[1:])


def _cleaned_text(raw: DataFrame) -> DataFrame:
    from quarry.operators.cleaning import clean_text
    return clean_text(raw)


def chunk_fields(raw: DataFrame) -> DataFrame:
    return chunk_cleaned(_cleaned_text(raw), body=False)


def chunk_body(raw: DataFrame, size: int = DEFAULT_CHUNK_SIZE, overlap: int = DEFAULT_OVERLAP) -> DataFrame:
    return chunk_cleaned(_cleaned_text(raw), size=size, overlap=overlap, fields=False)


def chunk_documents(raw: DataFrame) -> DataFrame:
    """Title, abstract and body chunks of every record with a body."""
    return chunk_cleaned(_cleaned_text(raw))

