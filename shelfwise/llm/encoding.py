"""Turning texts into token ids inside tasks, with a tokenizer in the JSON format of ``tokenizers``."""

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Token ids are stored as binary strings of little-endian unsigned 32-bit numbers.
TOKEN_ID = np.dtype("<u4")

# The pattern by which byte-level BPE splits a text, less its look-ahead, which would rule out the fast regex engine.
# All that the look-ahead does is to leave the last character of a run of white space to what follows the run.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
_SPACE_RUN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")

Encoder = Callable[[str], bytes]


def load_encoder(tokenizer_file: str) -> Callable[[], Encoder]:
    """Read the file here, and return what a task calls to get its function from a text to ids.

    Plain byte-level BPE runs on ``tiktoken``, which gives the same ids several times faster. No special tokens are
    added, and their names in a text are ordinary text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    settings = json.loads(definition)
    if _is_plain_byte_bpe(settings):
        return partial(_build_tiktoken_encoder, _build_mergeable_ranks(settings))
    return partial(_build_huggingface_encoder, definition)


def _build_huggingface_encoder(definition: str) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID
    ).tobytes()


def _build_tiktoken_encoder(ranks: dict[bytes, int]) -> Encoder:
    encoding = tiktoken.Encoding(
        "corpus",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(text: str) -> bytes:
        cuts = [
            run.end() - 1 for run in _SPACE_RUN.finditer(text) if run.end() < len(text)
        ]
        parts = (text[start:end] for start, end in zip([0, *cuts], [*cuts, None]))
        return b"".join(
            encoding.encode_to_numpy(part).astype(TOKEN_ID).tobytes()
            for part in parts
            if part
        )

    return encode


def _is_plain_byte_bpe(settings: dict) -> bool:
    """Whether texts are only split by the usual pattern, and the order of the merges is that of their ids."""
    model = settings["model"]
    splitter = settings.get("pre_tokenizer") or {}
    extras = [
        settings.get("normalizer"),
        splitter.get("add_prefix_space"),
        splitter.get("use_regex") is False,
    ]
    extras += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    extras += [not token["special"] for token in settings["added_tokens"]]
    if "merges" not in model or splitter.get("type") != "ByteLevel" or any(extras):
        return False
    ids = [model["vocab"][token] for token in _get_merged_tokens(model)]
    return (
        ids == sorted(set(ids))
        and _build_byte_decoder().keys() <= model["vocab"].keys()
    )


def _build_mergeable_ranks(settings: dict) -> dict[bytes, int]:
    model = settings["model"]
    byte_of = _build_byte_decoder()
    return {
        bytes(map(byte_of.get, token)): model["vocab"][token]
        for token in [*byte_of, *_get_merged_tokens(model)]
    }


def _get_merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


def _build_byte_decoder() -> dict[str, int]:
    """A byte-level vocabulary writes visible bytes as themselves, and the others as the characters from U+0100 on."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + index): byte for index, byte in enumerate(hidden)
    }
