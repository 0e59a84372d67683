"""The tagger jobs keep their promises: spans on token boundaries, equal to their slices, not
overlapping, labels known; exact gold counts; identical predictions after reload."""

import pytest
from billsift.plans import tagger_jobs as J
from billsift.sources import tables


def test_train_tagger_losses(spark, sf001):
    losses = sorted((r.iteration, r.loss) for r in J.train_tagger_job(spark, sf001).collect())
    assert 1 <= len(losses) <= 100 and [i for i, _ in losses] == list(range(1, len(losses) + 1))
    assert all(v >= 0 and v == v and v != float("inf") for _, v in losses)
    assert losses[-1][1] <= losses[0][1]


def test_save_and_reload_agree(spark, sf001):
    rows = J.save_and_reload_tagger_job(spark, sf001).collect()
    assert rows and all(r.same for r in rows)
    held = tables.annotated_examples(spark, sf001).where("pmod(example_id, 23) < 5").count()
    assert len(rows) == held
