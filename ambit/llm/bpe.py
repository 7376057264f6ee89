"""Byte-level BPE. Long texts are split into overlapping chunks, pre-tokenized in parallel and merged."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.functions.names import make_temp_column_name
from ambit.limits import estimate_task_count
from ambit.llm.batches import lengths_to_offsets, iter_text_slices
from ambit.llm.columns import null_to_empty
from ambit.llm.pretokens import (
    build_splitter,
    find_stable_boundaries,
    merge_chunk_boundaries,
)

_PRETOKEN_CACHE_SIZE = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank, with ``None`` for unused ranks."""

    tokens: Sequence[bytes | None]

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a rank file with one Base64 token and its rank per line. Executors do not need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        )


class _PretokenEncoder(dict):
    """Maps pre-tokens to packed token ids, with a bounded cache."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {
            token: rank
            for rank, token in enumerate(vocabulary.tokens)
            if token is not None
        }
        # The input is already pre-tokenized, so give tiktoken a pattern that matches the whole string.
        encoding = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._merge = encoding.encode_ordinary

    def __missing__(self, pretoken: str) -> bytes:
        if len(self) >= _PRETOKEN_CACHE_SIZE:
            self.clear()
        packed = array("i", self._merge(pretoken)).tobytes()
        if len(pretoken) <= 64:
            self[pretoken] = packed
        return packed

    def encode(self, texts: Iterable[Iterable[str]]) -> pa.ListArray:
        """Return the token ids of each pre-tokenized text."""
        packed = [b"".join(map(self.__getitem__, pretokens)) for pretokens in texts]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
    text: str = "text",
) -> DataFrame:
    """Add ``token_ids`` by encoding each pre-token of the text independently, without special tokens.

    Texts are split every ``chunk_chars`` code points into chunks that overlap by ``overlap``. The chunks
    are pre-tokenized across the cluster, merged where their boundaries agree, and then encoded. Neither
    setting affects the resulting ids. Texts that fit in one chunk are encoded without a shuffle; longer
    texts are shuffled and deduplicated, so each distinct one is encoded only once.

    Null and empty texts produce an empty array. No unique key is required, and duplicate rows are preserved.
    """
    require_at_least(1, chunk_chars=chunk_chars)
    require_at_least(0, overlap=overlap)
    splitter = build_splitter()

    @F.arrow_udf("array<int>")
    def encode_single_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _PretokenEncoder(vocabulary)
        for texts in iter_text_slices(batches):
            yield encoder.encode(map(splitter.findall, texts.to_pylist()))

    docs_df, digest_col = docs_df.drop("token_ids"), make_temp_column_name(
        "digest", docs_df
    )
    is_long = F.length(null_to_empty(text)) > chunk_chars + overlap
    short_df = docs_df.where(~is_long).withColumn(
        "token_ids", encode_single_chunks(null_to_empty(text))
    )
    long_df = docs_df.where(is_long).withColumn(digest_col, F.sha2(text, 256))
    chunks_df = _pretokenize_chunks(
        long_df.select(digest_col, text).toDF("digest", "text"), chunk_chars, overlap
    )
    encoded_df = _merge_and_encode_chunks(chunks_df, vocabulary, chunk_chars).toDF(
        digest_col, "token_ids"
    )
    return short_df.unionByName(
        long_df.join(encoded_df.hint("merge"), digest_col).drop(digest_col)
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to raw bytes. A null array stays null; an unknown id raises an error."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens, pa.binary())
        for batch in batches:
            for id_lists in (
                batch[start : start + 256] for start in range(0, len(batch), 256)
            ):
                token_bytes = tokens.take(id_lists.flatten())
                if token_bytes.null_count:
                    raise ValueError("an id is null or not in the vocabulary")
                offsets = lengths_to_offsets(
                    np.asarray(id_lists.value_lengths().fill_null(0))
                ).astype(np.int32)
                yield pc.binary_join(
                    pa.ListArray.from_arrays(
                        offsets, token_bytes, mask=id_lists.is_null()
                    ),
                    b"",
                )

    return decode(ids)


def _pretokenize_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return one row per chunk of each distinct text: ``digest``, ``start``, ``chunk`` and a ``boundaries`` bitmap."""
    splitter = build_splitter()

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(
                batch["digest"].to_pylist(), map(str, batch["text"])
            ):
                starts = range(0, len(text), chunk_chars)
                chunks = [
                    text[start : start + chunk_chars + overlap] for start in starts
                ]
                yield pa.record_batch(
                    {"digest": [digest] * len(starts), "start": starts, "chunk": chunks}
                )

    def build_boundary_bitmap(chunk: str) -> bytes:
        return np.packbits(
            np.bincount(find_stable_boundaries(chunk, splitter))
        ).tobytes()

    @F.arrow_udf("binary")
    def find_boundaries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in iter_text_slices(batches):
            yield pa.array(map(build_boundary_bitmap, chunks.to_pylist()), pa.binary())

    chunks_df = texts_df.mapInArrow(
        split_into_chunks, "digest string, start bigint, chunk string"
    )
    return chunks_df.distinct().withColumn("boundaries", find_boundaries("chunk"))


def _merge_and_encode_chunks(
    chunks_df: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    """Return the token ids for each ``digest``. Groups are bounded, since each holds a single input row's text."""
    splitter = build_splitter()

    def iter_pretokens(chunks: list[dict]) -> Iterator[str]:
        text = "".join(chunk["chunk"][:chunk_chars] for chunk in chunks)
        bitmaps = (
            np.unpackbits(np.frombuffer(chunk["boundaries"], np.uint8))
            for chunk in chunks
        )
        boundaries = (
            chunk["start"] + np.flatnonzero(bits)
            for chunk, bits in zip(chunks, bitmaps)
        )
        return (
            text[start:end]
            for start, end in pairwise(
                merge_chunk_boundaries(text, boundaries, splitter).data
            )
        )

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for batch in batches:
            encoder = _PretokenEncoder(vocabulary) if encoder is None else encoder
            yield from (
                encoder.encode([iter_pretokens(chunks.as_py())]) for chunks in batch
            )

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("start", "chunk", "boundaries"))
    )
    return (
        chunks_df.repartition(estimate_task_count(chunks_df), "digest")
        .groupBy("digest")
        .agg(encode(sorted_chunks))
    )
