"""Encode documents as byte-level BPE token ids and decode them back to text."""

import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.llm.arrays import lengths_to_offsets, to_list_array
from kelvinlake.llm.merge_tree import TOMBSTONE, Merges
from kelvinlake.llm.pretokenize import Pretokenizer
from kelvinlake.llm.tasks import MEGABYTE, select_id_and_text, map_batches

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PACKED_ID_DTYPE = "<u4"


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    The file's truncation and padding settings are ignored. The file size bounds the broadcast size.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(unprintable, start=256)
        )
        self._byte_ids = np.array(
            [vocab[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)]
        )

        merges = config["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        merge_table = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = Merges(*np.array(merge_table, np.int64).reshape(-1, 3).T)

        id_to_bytes = {id_: content for content, id_ in added_tokens.items()}
        for token, id_ in vocab.items():
            if id_ not in id_to_bytes:
                id_to_bytes[id_] = token.translate(byte_decoder).encode("latin-1")
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )
        self._added = pa.array(list(added_tokens), pa.large_binary())
        self._added_ids = np.array(list(added_tokens.values()), np.int64)
        self._pretokenizer = Pretokenizer(added_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. BPE merges run once per distinct pre-token."""
        text_bytes = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        offsets = self._pretokenizer.cut(text_bytes)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(text_bytes))]
        pretokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        pretokens = pretokens.dictionary_encode()
        ids = self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        text_starts = np.searchsorted(
            offsets, lengths_to_offsets([len(text) for text in text_bytes])
        )
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_starts])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Invalid UTF-8 is replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        token_lists = to_list_array(
            tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(token_lists, b"").to_pylist()
        ]

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(pretokens).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(pretokens.buffers()[2] or b"", np.uint8, offsets[-1])
        tokens = self._merges.apply(self._byte_ids[data], offsets)
        added_idx = pc.index_in(pretokens, self._added).fill_null(-1).to_numpy()
        tokens[np.repeat(added_idx >= 0, lengths)] = TOMBSTONE
        tokens[offsets[:-1][added_idx >= 0]] = self._added_ids[
            added_idx[added_idx >= 0]
        ]
        keep_mask = tokens != TOMBSTONE
        return to_list_array(
            tokens[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]
        )


def encode(docs: DataFrame, tokenizer: Tokenizer, packed: bool = False) -> DataFrame:
    """Return each document's ``doc_id`` and the token ``ids`` of its full text, without a shuffle.

    ``ids`` is an array or, if ``packed``, the little-endian uint32 bytes that training data loaders
    read. Null or empty text yields no ids. Special tokens are never inserted, but any that appear
    literally in the text are encoded to their ids.
    """
    return _encode(docs, tokenizer, packed, with_text=False)


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
    return _encode(docs, tokenizer, packed, with_text=True)


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids`` (packed or not) with the decoded ``text``.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    ids_type = ids_df.schema["ids"].dataType.simpleString()

    def decode_batch(batch):
        ids = _unpack_ids(batch["ids"]) if ids_type == "binary" else batch["ids"]
        return {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "text": tokenizer_bc.value.decode(ids),
        }

    return map_batches(
        ids_df, decode_batch, f"doc_id long, ids {ids_type}, text string"
    )


def _encode(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool, with_text: bool
) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch):
        ids = tokenizer_bc.value.encode(batch["text"])
        columns = {"doc_id": batch["doc_id"], "ids": _pack_ids(ids) if packed else ids}
        return (
            columns | {"text": tokenizer_bc.value.decode(ids)} if with_text else columns
        )

    schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}"
    schema += ", text string" if with_text else ""
    return map_batches(select_id_and_text(docs), encode_batch, schema, 4 * MEGABYTE)


def _pack_ids(ids: pa.ListArray) -> list[bytes]:
    flat_ids = ids.values.to_numpy().astype(_PACKED_ID_DTYPE)
    return [
        flat_ids[start:end].tobytes()
        for start, end in pairwise(ids.offsets.to_pylist())
    ]


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    rows = [np.frombuffer(data or b"", _PACKED_ID_DTYPE) for data in packed.to_pylist()]
    return to_list_array(
        np.concatenate(rows).astype(np.int64),
        lengths_to_offsets([len(row) for row in rows]),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not pretokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
