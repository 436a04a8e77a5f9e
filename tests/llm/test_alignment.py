"""Token alignment against pairwise comparison of byte ranges, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deedflow.llm import alignment

SCHEMA = "doc_id long, text string, block string, links string"
TEXTS = [
    None, "", " ", "Hello  world", "les étés d'hier\n\tfurent  longs", "<|endoftext|> <s> <unk> <0x0A>", "▁x",
    "①​ 的字 🙂🙂", "antidisestablishmentarianism unbelievably", "one", "one", "\x00 control", "word " * 3000, "a" * 5000,
]


def byte_level() -> dict[str, int]:
    """Bytes by the printable characters that spell them in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def spans(ids: list[int], spell) -> list[tuple[int, int, int]]:
    found, at = [], 0
    for i in ids:
        found.append((i, at, at + len(spell(i))))
        at = found[-1][2]
    return found


def tokens_of(text: str | None) -> tuple[list, list]:
    folder = os.environ["TOKENIZER_DIR"]
    first, letters = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), byte_level()
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    spell_a = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    if not text:
        return [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    whole = (" " + text).encode()
    if b"".join(map(spell_a, a)) != whole or b"".join(map(spell_b, b)) != whole:
        return [], []
    return spans(a, spell_a), spans(b, spell_b)


def spelled_groups(a: list, b: list) -> list[tuple[list, list]]:
    cuts = sorted({t[2] for t in a} & {t[2] for t in b})
    inside = lambda tokens, low, high: [t[0] for t in tokens if low < t[2] <= high]
    return [(inside(a, low, high), inside(b, low, high)) for low, high in zip([0, *cuts], cuts)]


def test_figures_equal_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_PER_BLOCK", 20)  # several blocks
    texts = [t if t is None or len(t) < 500 else t[:400] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    tokens = [tokens_of(t) for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in tokens]
    counts = Counter(pair for doc in links for pair in doc)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    found = {r["doc_id"]: r for r in alignment.weigh_links(docs).collect()}
    shown = {r["doc_id"]: r["groups"] for r in alignment.align_tokens(docs).collect()}
    assert len(found) == len(shown) == len(texts)
    for i, (a, b) in enumerate(tokens):
        groups = spelled_groups(a, b)
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(counts[p] == highest[p[1]] for p in links[i])
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        want = (i, len(a), len(b), len(groups), len(links[i]), best, sum(counts[p] for p in links[i]), digest)
        assert tuple(found[i]) == want, texts[i]
        assert [(g["a"], g["b"]) for g in shown[i]] == groups
    assert found[6]["n_a"] == 0 and found[5]["n_a"] > 0  # a piece's space sign is no space; control strings are plain text


def test_long_texts_and_empty_table(spark):
    found = alignment.weigh_links(spark.createDataFrame([(None, t, None, None) for t in TEXTS], SCHEMA)).collect()
    assert len(found) == len(TEXTS) and max(r["n_links"] for r in found) >= 3000
    assert alignment.weigh_links(spark.createDataFrame([], SCHEMA)).collect() == []
    empty = alignment.weigh_links(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect()
    assert [tuple(r) for r in empty] == [(1, 0, 0, 0, 0, 0, 0, "")]
