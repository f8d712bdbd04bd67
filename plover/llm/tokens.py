"""Token ids of texts, encoded on the executors with a given tokenizer file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plover.llm.texts import ranges

#: New words that an encoder remembers before it forgets older ones.
MOST_WORDS = 500_000
#: Texts are encoded together up to so many characters.
GROUP_CHARS = 1 << 20
#: Stands between words that are encoded together.
MARK = "\x01"
#: A word of letters that normalizing leaves as they are, but for their case, and the punctuation after it.
LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, which is sent to the workers, as they may not have the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each text followed by end_id.

    A tokenizer that drops white space gives the same ids for a text as for its words one by one. Its words are
    then encoded once each, and remembered. After most_words new ones it forgets those not met since the last time.
    """

    _last: tuple[int, "Encoder"] | None = None

    def __init__(self, vocabulary: str, end_id: int, most_words: int = MOST_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has a core of its own
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.end = array("I", [end_id]).tobytes()
        self.most_words = most_words
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.mark = self._ids([MARK])[0]
        one = [self._ids([x])[0] for x in ("re", "-made,", "re \n\t -made, ")]
        self.by_words = one[0] + one[1] == one[2]
        self.folds = self._ids(["Re"]) == one[:1]
        self.direct = self._without_splitting(vocabulary) if self.by_words and self.folds else None

    @classmethod
    def shared(cls, vocabulary: str, end_id: int) -> "Encoder":
        """One encoder for all tasks that a worker runs with this vocabulary."""
        key = hash((vocabulary, end_id))
        if cls._last is None or cls._last[0] != key:
            cls._last = (key, cls(vocabulary, end_id))
        return cls._last[1]

    def _without_splitting(self, vocabulary: str):
        """The same tokenizer without the steps that don't change lower-case words of letters; None if they do."""
        from tokenizers import Tokenizer

        config = json.loads(vocabulary)
        steps = config["pre_tokenizer"] or {}
        config["normalizer"] = None
        others = [s for s in steps.get("pretokenizers", []) if s["type"] != "Split"]
        config["pre_tokenizer"] = steps | {"pretokenizers": [{"type": "WhitespaceSplit"}, *others]}
        if steps.get("type") != "Sequence":
            return None
        direct = Tokenizer.from_str(json.dumps(config))
        letters = [chr(c) for c in range(0x61, 0x100) if LETTERS.fullmatch(chr(c)) and chr(c).islower()]
        words = ["".join(letters[k::7]) for k in range(7)]
        base = self._ids(words, direct)
        same = base == self._ids(words) == self._ids([w.upper().replace("SS", "ß").replace("Ÿ", "ÿ") for w in words])
        apart = [ids + self._ids(["'!?"])[0] for ids in base] == self._ids([f"{w}'!?" for w in words])
        return direct if same and apart else None

    def _ids(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _apart(self, words: list[str], tokenizer=None) -> list[bytes]:
        """The ids of each word. They are encoded as one text with marks between them, which takes less time than one by one."""
        if not words or len(self.mark) != 4:
            return self._ids(words, tokenizer)
        ids = np.frombuffer(self._ids([f" {MARK} ".join([*words, ""])], tokenizer)[0], np.uint32)
        ends = np.flatnonzero(ids == np.frombuffer(self.mark, np.uint32)[0])
        whole, starts = ids.tobytes(), np.concatenate([[0], ends[:-1] + 1]) * 4
        return [whole[a:b] for a, b in zip(starts.tolist(), (ends * 4).tolist(), strict=True)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words.

        Words of letters go to the tokenizer without its first steps, which take half of the time.
        """
        if self.older:
            met = {w: self.older[w] for w in words if w in self.older}
            self.known.update(met)
            words = words.difference(met)
        new, plain, forms = set(), set(), []
        for word in words:
            if self.direct and (parts := LETTERS.fullmatch(word)):
                letters, tail = parts.groups()
                base = letters.lower()
                plain.add(base)
                if base != word:
                    new.add(tail)
                    forms.append((word, base, tail))
            else:
                new.add(word)
        known = self.known
        plain = [w for w in plain if w not in known]
        known.update(zip(plain, self._apart(plain, self.direct), strict=True))
        new = [w for w in new if w not in known]
        alone = [w for w in new if MARK in w]
        known.update(zip(alone, self._ids(alone)))
        together = [w for w in new if MARK not in w]
        known.update(zip(together, self._apart(together), strict=True))
        known.update([(word, known[base] + known[tail]) for word, base, tail in forms])

    def encode(self, texts: Iterator[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= GROUP_CHARS:
                yield from self._encoded(some)
                some, size = [], 0
        yield from self._encoded(some)

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        if not self.by_words:
            yield from (ids + self.end for ids in self._ids(texts))
            return
        if len(self.known) > self.most_words:
            self.known, self.older = {"": b""}, self.known
        words = pc.split_pattern(pa.array([t.replace("\n", " ").replace("\t", " ") for t in texts], pa.string()), " ")
        # Each different word is looked up once, and its ids are then copied to wherever it stands.
        numbered = words.values.dictionary_encode()
        different, number = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), numbered.indices.to_numpy()
        self._learn(set(filterfalse(self.known.__contains__, different)))
        found = list(map(self.known.__getitem__, different))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        own = sizes[number]
        ids = np.frombuffer(b"".join(found), np.uint32)[ranges((np.cumsum(sizes) - sizes)[number], own)].tobytes()
        ends = (4 * np.concatenate([[0], np.cumsum(own)])[words.offsets.to_numpy()]).tolist()
        yield from (ids[a:b] + self.end for a, b in zip(ends, ends[1:]))


def bits_needed(vocabulary: str) -> int:
    """The fewest bits that hold every id of the vocabulary."""
    from tokenizers import Tokenizer

    ids = Tokenizer.from_str(vocabulary).get_vocab(with_added_tokens=True).values()
    return max(1, max(ids, default=1).bit_length())
