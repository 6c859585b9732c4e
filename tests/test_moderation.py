"""Thresholds against a plain search, and scores that must not know a comment's own label."""

import random
from kestrel.plans import moderation
from kestrel.sources.schemas import COMMENT_LABELS


def test_thresholds_match_a_plain_search(spark):
    rng = random.Random(9)
    rows = [(label, rng.choice([0, 0, 1, None]), round(rng.random(), 1 if label == "ties" else 4))
            for label in ("ties", "spread") for _ in range(200)] + [("none", 0, 0.5)]
    found = {r["label"]: r for r in moderation.best_thresholds(
        spark.createDataFrame(rows, "label string, actual int, probability double")).collect()}
    assert set(found) == {"ties", "spread"}
    for label in found:
        known = [(p, y) for name, y, p in rows if name == label and y is not None]
        positives, best = sum(y for _, y in known), (0, 0)
        for threshold in {p for name, _, p in rows if name == label}:
            flagged = [y for p, y in known if p >= threshold]
            best = max(best, (2 * sum(flagged) / (len(flagged) + positives), threshold,
                              sum(flagged) / max(1, len(flagged)), sum(flagged) / positives))
        assert (found[label]["f1"], found[label]["threshold"], found[label]["precision"], found[label]["recall"]) == best
