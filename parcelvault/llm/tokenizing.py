"""Batch tokenization that encodes each distinct word only once."""

import json
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from parcelvault.llm.batches import flatten_to_bytes

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A space followed by a short word, in scripts classified identically by all Unicode versions.
_PLAIN_WORD_PATTERN = r"^ [!-~\x{A1}-\x{4FF}][\n!-~\x{A1}-\x{4FF}]{0,60}$"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class BatchEncoder:
    """Batch encoder whose ids exactly match ``tokenizers`` with ``add_special_tokens=False``.

    In byte-level BPE, no token crosses the boundary before a word's leading space, so texts are
    split there and each distinct chunk is encoded once. Nearly all chunks are plain words, which
    use ``tiktoken`` with the same vocabulary because it is several times faster. Other tokenizer
    types fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if _is_plain_byte_bpe(config):
            ranks = _build_byte_ranks(config["model"]["vocab"], self._added_tokens)
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._starts_word = np.zeros(max(ranks.values()) + 1, bool)
            self._starts_word[
                [rank for token, rank in ranks.items() if token[:1] == b" "]
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset plus the end offset."""
        if self._merger is None:
            ids_by_text = self._encode_each(texts)
            return ids_by_text.values.to_numpy(), ids_by_text.offsets.to_numpy()
        chunks, chunk_offsets = _split_before_words(texts)
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(
            unique_chunks, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for token in self._added_tokens:
            is_plain &= ~pc.match_substring(unique_chunks, token).to_numpy(
                zero_copy_only=False
            )
        id_lists = pa.concat_arrays(
            [
                self._encode_words(unique_chunks.filter(is_plain)),
                self._encode_each(unique_chunks.filter(~is_plain)),
            ]
        )
        list_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        ids_by_chunk = id_lists.take(list_indices[dict_encoded.indices.to_numpy()])
        return (
            ids_by_chunk.values.to_numpy(),
            ids_by_chunk.offsets.to_numpy()[chunk_offsets],
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        joined = flatten_to_bytes(words)[0].tobytes().decode()
        ids = self._merger.encode_to_numpy(joined, disallowed_special=())
        offsets = np.append(np.flatnonzero(self._starts_word[ids]), len(ids))
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, pa.large_list(pa.uint32()))


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE that encodes words independently, with merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_byte_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    """Map raw token bytes to ranks by inverting the byte-to-Unicode mapping of byte-level BPE.

    In that mapping, printable bytes map to themselves and the rest to code points above 255.
    """
    printable_bytes = set(
        chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))
    )
    unicode_to_byte = dict(zip(count(256), sorted(set(range(256)) - printable_bytes)))
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks, and the index of each text's first chunk plus the total chunk count."""
    data, offsets = flatten_to_bytes(texts)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[space_indices + 1]
    precedes_word = (next_bytes > ord(" ")) & ~np.isin(next_bytes, _SPACE_LEAD_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[space_indices[precedes_word & ~is_boundary[space_indices + 1]]] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)
