"""Tokenize full texts using a Hugging Face ``tokenizers`` vocabulary file."""

import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from depotflow.llm.arrays import Utf8Buffer
from depotflow.llm.corpus import annotate

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The split pattern backtracks, and tiktoken fails on runs of about a million characters.
_MAX_FAST_BYTES = 1 << 19


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame,
    vocab_path: str,
    id_type: str = "<u4",
    special_as_text: bool = False,
) -> DataFrame:
    """Add a binary ``ids`` column with the token ids of ``text``, packed as ``id_type`` values.

    No special tokens are added. One that appears literally in the text is encoded as its id unless
    ``special_as_text`` is set. Null text has no tokens. The vocabulary is read once and broadcast.

    Plain byte-level BPE vocabularies use tiktoken, which produces the same ids six times as fast.
    """
    tokenizer = Tokenizer.from_file(vocab_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.get_vocab_size() - 1 > np.iinfo(id_type).max:
        raise ValueError(f"The ids of {vocab_path} do not fit {id_type}")
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _to_tiktoken_encoding(tokenizer))
    )

    def encode_batch(texts: pa.Array) -> list[list[bytes]]:
        hf_tokenizer, tiktoken_encoding = broadcast_tokenizers.value
        hf_tokenizer.encode_special_tokens = special_as_text
        encoded = []
        for text, n_bytes in zip(texts.to_pylist(), np.diff(Utf8Buffer(texts).offsets)):
            if (
                tiktoken_encoding
                and n_bytes <= _MAX_FAST_BYTES
                and not any(token in text for token in added_tokens)
            ):
                ids = tiktoken_encoding.encode_to_numpy(text, disallowed_special=())
            else:
                ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
            encoded.append(np.asarray(ids, id_type).tobytes())
        return [encoded]

    return annotate(docs, encode_batch, "ids binary")


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order; otherwise return None."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or any(model[name] for name in unsupported_options)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
    ):
        return None
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    vocab = model["vocab"]
    merged_tokens = [left + right for left, right in model["merges"]]
    merged_ids = [vocab[token] for token in merged_tokens]
    if merged_ids != sorted(set(merged_ids)) or not char_to_byte.keys() <= vocab.keys():
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
