"""Find licence notices in documents by an exact set-similarity join with notice templates.

A document is cut into overlapping blocks of words, so that every stretch as long as the
longest template lies inside one block. A block matches a template when it holds at least the
threshold share of the template's distinct words. The join is exact and filtered in three
ways: tokens are ordered by how rare they are in the whole corpus, and a match must share one
of the template's first tokens in that order (prefix); a block must have enough distinct words
(length); and the tokens that remain after a shared one must still suffice (position).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarframe.llm.rows import map_rows, matching_words

THRESHOLD = 0.8

#: Phrases that name a licence by themselves, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notice templates and their labels: the sentences by which common licences are declared.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
    "with the License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-ShareAlike License": "cc-by-sa",
}


class TemplateIndex:
    """Templates as sets of words in corpus order, indexed by the first ones of each."""

    def __init__(self, templates: dict[str, str], threshold: float, frequency: dict[bytes, int]):
        rank = {word: n for n, word in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
        self.templates = []
        self.index: dict[bytes, list[tuple[int, int]]] = {}
        for text, label in templates.items():
            words = sorted(set(matching_words(text)), key=rank.__getitem__)
            if not words:
                continue
            needed = math.ceil(threshold * len(words) - 1e-9)
            for position, word in enumerate(words[: len(words) - needed + 1]):
                self.index.setdefault(word, []).append((len(self.templates), position))
            self.templates.append((label, words, needed))
        self.stride = max((len(matching_words(text)) for text in templates), default=1) or 1
        self.first_tokens = frozenset(self.index)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, str, float]]:
        """Matching blocks: start and end word, label, share of the template's words."""
        if self.first_tokens.isdisjoint(words):
            return
        for start in range(0, max(1, len(words) - self.stride), self.stride):
            block = set(words[start : start + 2 * self.stride])
            tried = set()
            for word in self.first_tokens & block:
                for n, position in self.index[word]:
                    label, own, needed = self.templates[n]
                    # The first shared token in order bounds the overlap: nothing before it is shared.
                    if n in tried or len(block) < needed or any(w in block for w in own[:position]):
                        continue
                    tried.add(n)
                    if (shared := self.overlap(block, own, position, needed)) >= needed:
                        yield start, min(start + 2 * self.stride, len(words)), label, shared / len(own)

    @staticmethod
    def overlap(block: set[bytes], own: list[bytes], position: int, needed: int) -> int:
        """Shared words from the first shared one on; 0 once the words left cannot suffice."""
        shared = 0
        for left, word in zip(range(len(own) - position, 0, -1), own[position:], strict=True):
            if shared + left < needed:
                return 0
            shared += word in block
        return shared


def token_frequency(docs: DataFrame, text_col: str, tokens: set[bytes]) -> dict[bytes, int]:
    """In how many documents of the corpus each of the given tokens occurs."""

    def task(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts: Counter[bytes] = Counter()
        for (text,) in rows:
            counts.update(tokens.intersection(matching_words(text)))
        yield from counts.items()

    counts = map_rows(docs.select(text_col), task, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = {bytes(row.token): row.n for row in counts.collect()}  # one row for each template word at most
    return {token: found.get(token, 0) for token in tokens}


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: dict[str, str] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Licence phrases and notices of every whole text: one result row for each document row.

    Returns the id, ``n_words``, ``phrases`` (first word and label of each place where a phrase
    stands) and ``notices`` (start and end word of each matching block, label and the share of
    the template found). Both arrays are empty where nothing is found, also for missing texts.
    Templates and phrases are arguments, so they fit in memory by themselves. Other columns are
    ignored.
    """
    tokens = {word for text in templates for word in matching_words(text)}
    index = TemplateIndex(templates, threshold, token_frequency(docs, text_col, tokens))
    wanted = [(f" {b' '.join(matching_words(p)).decode()} ".encode(), label) for p, label in phrases.items()]

    def task(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = matching_words(text)
            line = b" " + b" ".join(words) + b" "
            places = []
            for phrase, label in wanted:
                at = line.find(phrase)
                while at >= 0:
                    places.append({"first_word": line.count(b" ", 0, at), "label": label})
                    at = line.find(phrase, at + 1)
            notices = [
                {"first_word": a, "end_word": b, "label": label, "score": score}
                for a, b, label, score in index.matches(words)
            ]
            yield doc_id, len(words), places, notices

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_rows(
        docs.select(id_col, text_col),
        task,
        f"`{id_col}` {id_type}, n_words long, phrases array<struct<first_word: long, label: string>>, "
        "notices array<struct<first_word: long, end_word: long, label: string, score: double>>",
    )
