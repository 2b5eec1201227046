"""Token ids of whole texts under a byte-level vocabulary."""

from __future__ import annotations

import json

import tiktoken

from dimstore.llm.bpe import byte_symbols

# How byte-level vocabularies cut a text before they merge anything.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoding with the vocabulary in a tokenizer's JSON text, several times as fast as that tokenizer.

    The ids must follow the order of the merges, as merging goes by them here.
    """
    spec = json.loads(tokenizer_json)
    vocabulary = spec["model"]["vocab"]
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if made != sorted(made) or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("the vocabulary must be byte-level, add no space, and have its ids in the order of its merges")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
    ranks = {bytes(map(byte.__getitem__, name)): i for name, i in vocabulary.items() if name not in special}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
