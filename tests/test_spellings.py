"""Similar municipality names against comparing every two of them."""

from __future__ import annotations

import random

from deedflow.operators.spellings import match_commune_spellings, similar_names


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_pairs_equal_comparing_all_names(spark):
    """Names made up for the test: short, long, and with several errors in each."""
    draw = random.Random(8)
    names = {"".join(draw.choices("ABÉ -", k=draw.randint(1, 9))) for _ in range(120)}
    for base in ("SAINT-VERCHAMCOUR", "MONTVALBAR", "TILA"):
        for _ in range(30):
            letters = list(base)
            for _ in range(draw.randint(0, 3)):
                at = draw.randrange(len(letters))
                letters[at : at + draw.randint(0, 1)] = draw.choice(["", "X", "YZ"])
            names.add("".join(letters) or "Q")
    rows = [(draw.choice(["01", "2A"]), n) for n in sorted(names)]
    found = similar_names(spark.createDataFrame(rows, "code_departement string, commune string")).collect()
    got = {(r["code_departement"], r["commune"], r["other"]): r["distance"] for r in found}
    want = {(d, a, b): n for d, a in rows for e, b in rows if d == e and a != b and (n := edits_between(a, b)) <= 2}
    assert len(found) == len(got) and got == want and len(want) > 100


def test_rare_names_are_matched_to_frequent_ones(spark):
    rows = [("69", "VAUREMONT", "1")] * 30 + [("69", "VAUREMON", "1"), ("69", "VAURMONT ", None), ("69", "TILA", "2"), ("01", "VAUREMONT", "1"), ("69", "NA", "1"), (None, "VAUREMONTT", "1")]
    found = match_commune_spellings(spark.createDataFrame(rows, "code_departement string, commune string, code_commune string")).collect()
    assert sorted((r["commune"], r["likely_name"], r["distance"], r["same_code"]) for r in found) == [
        ("VAUREMON", "VAUREMONT", 1, True),
        ("VAURMONT ", "VAUREMONT", 2, False),
    ]
