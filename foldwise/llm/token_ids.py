"""Token ids of many texts, each distinct word encoded once per worker."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex

from foldwise.llm.words import NOT_SPACE, split_words

#: Distinct words (about 40 bytes each) and word parts that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_PARTS = 150_000

#: Characters whose lower case or composed form may depend on their neighbours, and control characters.
_UNUSUAL = regex.compile(r"[\x00-\x1f\x7f-\x9fİɐ-\U0010ffff]").search
_END = (0xFFFFFFFF).to_bytes(4, "little")

_encoders: dict[str, TokenIds] = {}


class TokenIds:
    """Ids by a tokenizer file that drops white space and never joins words across it.

    A text's ids are then its words' ids in a row. Words are told apart by
    64-bit hashes. Null and blank texts have no ids, and strings that look like
    special tokens are ordinary text.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        steps = json.loads(self._tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self._cut = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._parts: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._first = self._size = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else self._bytes.pre_tokenize_str(part)[0][0]
        return b"".join([x.id.to_bytes(4, "little") for x in self._model.tokenize(spelled)])

    def _encode_words(self, words: list[str]) -> np.ndarray:
        """Ids of all words, each word's closed by an end mark."""
        if len(self._parts) > REMEMBERED_PARTS:
            self._parts.clear()
        known, found = self._parts, []
        known["\x01"] = _END
        usual = "".join([f"{word} \x01 " for word in words]).lower()
        cut = self._cut(usual)
        for part in set(cut) - known.keys():
            known[part] = self._part(part)
        return np.frombuffer(b"".join(map(known.__getitem__, cut)), dtype="<u4")

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        unusual = np.array([_UNUSUAL(word) is not None for word in words], dtype=bool)
        order = np.concatenate((np.flatnonzero(~unusual), np.flatnonzero(unusual)))
        ids = [self._encode_words([words[i] for i in np.flatnonzero(~unusual)])]
        for i in np.flatnonzero(unusual):
            ids.append(np.array([*self._tokenizer.encode(words[i], add_special_tokens=False).ids, 0xFFFFFFFF], "<u4"))
        ids = np.concatenate(ids)
        ends = np.flatnonzero(ids == 0xFFFFFFFF)
        first = np.concatenate(([0], ends[:-1] + 1)) + len(self._ids)
        size = ends + len(self._ids) - first
        self._ids = np.concatenate((self._ids, ids))
        hashes = hashes[order]
        sort = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[sort])
        self._hashes = np.insert(self._hashes, at, hashes[sort])
        self._first = np.insert(self._first, at, first[sort])
        self._size = np.insert(self._size, at, size[sort])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin."""
        if len(self._hashes) > REMEMBERED_WORDS:
            self._forget()
        words = split_words(texts, NOT_SPACE)
        kinds, example, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._hashes, kinds), max(len(self._hashes) - 1, 0))
        new = self._hashes[at] != kinds if len(self._hashes) else np.ones(len(kinds), dtype=bool)
        if new.any():
            where = example[new]
            row = np.searchsorted(words.first, where, side="right") - 1
            whole = [(text or "").encode() for text in texts.to_pylist()]
            spans = zip(row.tolist(), words.start[where].tolist(), words.end[where].tolist())
            self._learn(kinds[new], [whole[i][low:high].decode() for i, low, high in spans])
            at = np.searchsorted(self._hashes, kinds)
        size = self._size[at][kind] if len(kinds) else np.zeros(0, dtype=np.int64)
        total = np.concatenate(([0], np.cumsum(size)))
        gather = np.arange(total[-1])
        if len(gather):
            gather += np.repeat(self._first[at][kind] - total[:-1], size)
        return self._ids[gather], total[words.first]


def token_ids(path: str) -> TokenIds:
    """The encoder for the tokenizer file at `path`, kept while the worker lives."""
    if path not in _encoders:
        _encoders[path] = TokenIds(path)
    return _encoders[path]
