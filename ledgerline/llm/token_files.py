"""Token ids in Parquet: one row per document, in the order of the document ids.

A folder of token files holds the columns ``part`` (number of the file),
``id``, ``part_start`` (tokens of the file's earlier documents), ``n_tokens``
and ``tokens`` (a list).  Tokens are dictionary-encoded, so a vocabulary of up
to 65,536 ids takes two bytes or less each; where a page's dictionary does not
pay, values are stored as packed differences.  Row groups and pages are kept
small and carry their smallest and largest id, so a reader can fetch the
lengths without the tokens, or the tokens of a few documents without the rest.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.words import WordCache

PUNCTUATION = ".,;:!?"
LATIN = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
LATIN_STEM = re.compile(f"[{LATIN}]+")
# Bytes of text that are encoded together: many enough to repeat words, few enough for small batches.
TEXT_BYTES = 4 << 20
# The tokenizer's own results take some hundred bytes per token until they are read.
WORDS_PER_CALL = 8192
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "1000",
}


class SpacedTokenizer:
    """A tokenizer that drops white space, applied to the different words of many texts at once.

    For such a tokenizer the ids of a text are those of its words in order.  A
    word of Latin letters is one unit up to its closing punctuation, so only its
    lower-case letters are encoded and remembered, many words in one call that
    is cut apart at the tokens that end words.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # For plain lower-case words the normaliser changes nothing and white space alone parts them.
        plain = json.loads(spec) | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
        self.plain_words = Tokenizer.from_str(json.dumps(plain))
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks_ends = bool(self.ends_word.any())
        self.cache = WordCache(self.encode_pieces, 100_000)

    def encode_plain(self, texts: list[str]) -> dict[str, bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return {t: np.array(e.ids, "<i4").tobytes() for t, e in zip(texts, coded)}

    def encode_stems(self, stems: list[str]) -> dict[str, bytes]:
        """The ids of lower-case words of Latin letters, encoded in one call and cut apart at word ends."""
        ids = np.array(self.plain_words.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, "<i4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(stems):
            return self.encode_plain(stems)
        data, ends = ids.tobytes(), (4 * ends).tolist()
        return {s: data[a:b] for s, a, b in zip(stems, [0, *ends], ends)}

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of words, or of the letters and the punctuation of words, as 32-bit little-endian numbers."""
        out: dict[str, bytes] = {}
        for start in range(0, len(pieces), WORDS_PER_CALL):
            some = pieces[start:start + WORDS_PER_CALL]
            stems = [p for p in some if self.marks_ends and LATIN_STEM.fullmatch(p)]
            if stems:
                out |= self.encode_stems(stems)
            out |= self.encode_plain([p for p in some if p not in out])
        return out

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        latin = pc.and_(pc.match_substring_regex(words, f"^[{LATIN}]+[{PUNCTUATION}]*$"), self.marks_ends)
        stems = pc.if_else(latin, pc.ascii_rtrim(pc.utf8_lower(words), PUNCTUATION), words)
        tails = pc.if_else(latin, pc.replace_substring_regex(words, f"^[{LATIN}]+", ""), "")
        pieces = pa.concat_arrays([stems, tails]).dictionary_encode()
        texts = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.cache.all_of(texts)
        of_pieces = as_lists([known[t] for t in texts])
        joined = of_pieces.take(pa.array(pieces.indices.to_numpy().reshape(2, -1).T.ravel()))
        return pa.ListArray.from_arrays(joined.offsets.take(pa.array(np.arange(0, len(joined) + 1, 2))), joined.flatten())

    def encode_all(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, ended by ``end_id``; NULL counts as empty."""
        split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        ids = self.encode_words(words.dictionary).take(words.indices)
        ends = ids.offsets.to_numpy()[split.offsets.to_numpy()]
        return pa.ListArray.from_arrays(ends + np.arange(len(ends), dtype=np.int32),
                                        np.insert(ids.flatten().to_numpy(), ends[1:], end_id))


def as_lists(data: list[bytes]) -> pa.ListArray:
    """Lists of 32-bit numbers from their bytes."""
    ends = np.cumsum([0, *map(len, data)]) // 4
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(data), "<i4"))


def slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Stretches of neighbouring texts of about ``size`` bytes together; a longer text is one by itself or ends one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


@lru_cache(maxsize=2)
def spaced_tokenizer(spec: str) -> SpacedTokenizer:
    """The tokenizer of a file's content, built once in each process."""
    return SpacedTokenizer(spec)


def write_token_files(df: DataFrame, path: str, spec: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write its ids, ended by ``end_id``, to ``path``.

    ``spec`` is the content of a tokenizer file whose tokenizer drops white
    space.  NULL and empty texts have the end id alone.  Documents are dealt to
    files by ranges of ids before they are encoded, so the files follow the
    order of ids; NULL ids come first, and rows that share an id are ordered by
    text.  Other columns of ``df`` are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, at = spaced_tokenizer(spec), 0
        for batch in batches:
            for some in slices(batch.column(1), TEXT_BYTES):
                tokens = tokenizer.encode_all(batch.column(1)[some], end_id)
                ends = tokens.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[some], pa.array(at + ends[:-1]), pa.array(np.diff(ends)), tokens],
                    ["id", "part_start", "n_tokens", "tokens"])
                at += int(ends[-1])

    slim = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    rows = (slim.repartitionByRange("id").sortWithinPartitions("id", "text")
            .mapInArrow(run, f"id {kind}, part_start bigint, n_tokens bigint, tokens array<int>"))
    rows.select(F.spark_partition_id().alias("part"), "*").write.options(**PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (id, start, n_tokens, tokens) of a folder of token files.

    ``start`` counts the tokens of all earlier documents.  Select only the
    columns you need: the tokens are read only if asked for, and a condition on
    ``id`` skips row groups and pages.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (files.join(F.broadcast(starts), "part")
            .select("id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "tokens"))


def crc32_of_tokens(tokens: Column | str) -> Column:
    """Unsigned CRC-32 of a list of ids written as little-endian 32-bit numbers."""
    @F.arrow_udf("bigint")
    def crc(lists: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in lists], pa.int64())

    return crc(tokens)
