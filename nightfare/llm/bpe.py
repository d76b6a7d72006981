"""Byte-level BPE encoding and decoding of a column, without a shuffle."""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.llm.arrays import to_list_array
from nightfare.llm.corpus import configure_session, sanitize_text, unique_column_name
from nightfare.llm.transducer import Transducer
from nightfare.llm.utf8 import StreamDecoder

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
# BPE merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_MAX_FILE_BYTES = 64 * 2**20

# Letters and digits added after Unicode 16.0, which tiktoken does not classify as such.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHAR_CLASS = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda m: chr(int(m[1], 16)), _NEWER_CODE_POINTS)
)


class TextEncoder:
    """Pre-tokenizes texts into pieces and encodes each distinct piece once per batch."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._transducer = Transducer(ranks)
        unicode16_pattern = regex.sub(
            r"\\p\{[LN]\w?\}", lambda m: f"[{m[0]}--{_NEWER_CHAR_CLASS}]", pattern
        )
        self._patterns = regex.compile(pattern), regex.compile(
            unicode16_pattern, regex.VERSION1
        )

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text. Special tokens are treated as ordinary text."""
        texts = list(texts)
        # The Unicode 16.0 pattern is slower, so use it only if the batch has newer characters.
        for pattern in self._patterns:
            split = partial(pattern.findall, concurrent=False)
            pieces = pa.array(map(split, texts), pa.list_(pa.binary()))
            dict_encoded = pieces.flatten().dictionary_encode()
            if not pc.match_substring_regex(
                dict_encoded.dictionary.view(pa.string()), _NEWER_CHAR_CLASS
            ).true_count:
                break
        tokens = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(pieces.offsets), tokens.values
        )

    def _encode_pieces(self, unique_pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. In-vocabulary pieces bypass the merges and map to a single token."""
        pieces = unique_pieces.to_numpy(zero_copy_only=False)
        ranks = np.fromiter(
            map(self._ranks.get, pieces, repeat(-1)), np.int32, len(pieces)
        )
        single_tokens = to_list_array(ranks, np.ones_like(ranks))
        merged_tokens = self._transducer.encode_all(pieces[ranks < 0].tolist())
        indices = np.where(
            ranks < 0, len(ranks) - 1 + np.cumsum(ranks < 0), np.arange(len(ranks))
        )
        return pa.concat_arrays([single_tokens, merged_tokens]).take(indices)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer backed by a broadcast vocabulary and split pattern.

    The DataFrame methods preserve all rows, including duplicates, and all columns, except that an
    output column overwrites any input column of the same name. Null texts and id lists are treated
    as empty. Texts may be of any length, and empty input produces empty output.
    """

    shared: Broadcast

    @property
    def ranks(self) -> Mapping[bytes, int]:
        return self.shared.value.ranks

    def encoder(self) -> TextEncoder:
        """Return the encoder, cached per process so transducer arcs are reused across tasks."""
        vocabulary = self.shared.value
        if vocabulary.encoder is None:
            vocabulary.encoder = TextEncoder(vocabulary.ranks, vocabulary.pattern)
        return vocabulary.encoder

    def decoder(self) -> StreamDecoder:
        return StreamDecoder(self.ranks)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = self.encoder()
            return (encoder.encode(batch.to_pylist()) for batch in batches)

        return docs.withColumn("token_ids", encode(sanitize_text()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column. See ``StreamDecoder`` for invalid ids."""

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = self.decoder()
            return (_decode_batch(decoder, batch) for batch in batches)

        return df.withColumn("decoded", decode("token_ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single UDF, so data is transferred to Python only once."""

        @F.arrow_udf("token_ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder, decoder = self.encoder(), self.decoder()
            for batch in batches:
                ids = encoder.encode(batch.to_pylist())
                fields = {"token_ids": ids, "decoded": _decode_batch(decoder, ids)}
                yield pa.record_batch(fields).to_struct_array()

        struct_col = unique_column_name(docs, "both")
        output_cols = {
            name: F.col(struct_col)[name] for name in ("token_ids", "decoded")
        }
        return (
            docs.withColumn(struct_col, round_trip(sanitize_text()))
            .withColumns(output_cols)
            .drop(struct_col)
        )


def load_tokenizer(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a tokenizer from a rank file on the driver; executors do not need a copy of the file.

    ``path`` defaults to ``DEFAULT_RANKS_FILE`` in the directory given by the ``TOKENIZER_DIR``
    environment variable.
    """
    configure_session(spark)
    ranks = read_ranks(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )
    vocabulary = SimpleNamespace(ranks=ranks, pattern=pattern, encoder=None)
    return Tokenizer(spark.sparkContext.broadcast(vocabulary))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    if os.path.getsize(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    with open(path, "rb") as rank_file:
        entries = filter(None, map(bytes.split, rank_file))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes((byte,)) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not have a token for every byte")
    return ranks


def _decode_batch(decoder: StreamDecoder, batch: pa.ListArray) -> pa.Array:
    ids = batch.flatten().fill_null(-1).to_numpy()
    end_offsets = batch.value_lengths().fill_null(0).to_numpy().cumsum()
    return pa.array(
        [decoder.decode(row_ids) for row_ids in np.split(ids, end_offsets)[:-1]],
        pa.string(),
    )
