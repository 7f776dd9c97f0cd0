"""Fast encoding with a byte-level BPE vocabulary saved by the `tokenizers` library.

The file's vocabulary is loaded as merge ranks into `tiktoken`, which gives the same ids about four times as fast.
That holds for files without a normalizer whose ids follow the order of the merges; others are refused.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split rule of byte-level BPE vocabularies of this format.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_by_letter() -> dict[str, int]:
    """The format writes printable Latin-1 bytes as themselves and the others as the letters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def load(path: str) -> tiktoken.Encoding:
    """The encoding stored at `path`; kept for the life of the process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    split = spec["pre_tokenizer"] or {}
    if model["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    letters = _bytes_by_letter()
    ranks = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids of {path} do not follow its merges")
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def load_plain(path: str) -> Tokenizer:
    """The same vocabulary in its own library, which splits texts of any form."""
    return Tokenizer.from_file(path)


def encode(path: str, text: str | None) -> np.ndarray:
    """Token ids (uint32) of a whole text; special strings inside it become their special ids."""
    encoding = load(path)
    try:
        return encoding.encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # about a million white-space characters in a row exhaust the splitter's stack
        return np.array(load_plain(path).encode(text, add_special_tokens=False).ids, np.uint32)
