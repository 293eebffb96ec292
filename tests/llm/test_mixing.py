"""Check raking and sampling against the target shares and plain iterative proportional fitting."""

import random

import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import run_named_query
from tractwise.llm import mixing, queries
from tractwise.llm.mixing import Margin, mix_to_targets

SCHEMA = "doc_id bigint, text string, source string, lang string, subject string, size bigint"
TARGETS = {
    "source": {"web": 0.4, "books": 0.35, "code": 0.25},
    "lang": {"en": 0.6, "fr": 0.4},
    "subject": {"art": 0.5, "law": 0.5},
}


def run_mixing(docs, margins, **options):
    result = (
        mix_to_targets(docs, margins, tokens="size", **options).toArrow().to_pandas()
    )
    return result.assign(expected=result.probability * result.n_tokens).sort_values(
        "doc_id"
    )


@pytest.fixture
def corpus(spark):
    """Return documents skewed toward one source, with language correlated with source."""
    rng = random.Random(0)
    rows = []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code"], [6, 2, 2])[0]
        lang = "en" if rng.random() < (0.9 if source == "code" else 0.6) else "fr"
        subject = rng.choice(["art", "art", "law"])
        rows.append((doc_id, "", source, lang, subject, rng.randint(1, 99)))
    return make_df(spark, SCHEMA, rows)


@pytest.mark.parametrize("token_share", [0.1, 0.5])
def test_meets_all_margins_even_with_saturated_cells(corpus, token_share):
    margins = [Margin(name, name, targets) for name, targets in TARGETS.items()]
    result = run_mixing(corpus, margins, token_share=token_share)
    budget = token_share * result.n_tokens.sum()
    assert (result.probability.max() == 1) == (token_share == 0.5)
    for name, targets in TARGETS.items():
        sampled = result[result.selected].groupby(name).n_tokens.sum()
        expected = result.groupby(name).expected.sum()
        assert dict(expected / budget) == pytest.approx(targets, abs=1e-3)
        assert dict(sampled / budget) == pytest.approx(targets, abs=0.035)

    # Raking preserves odds ratios: each log weight is a sum of one term per margin.
    uncapped = result[result.probability < 1]
    design = np.column_stack(
        [uncapped[name] == level for name in TARGETS for level in TARGETS[name]]
    )
    coefficients = np.linalg.lstsq(design.astype(float), np.log(uncapped.probability))[
        0
    ]
    assert np.allclose(design @ coefficients, np.log(uncapped.probability))


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    margins = [Margin("source", "source")]
    baseline = list(run_mixing(corpus, margins).selected)
    assert baseline == list(run_mixing(corpus.repartition(5), margins).selected)
    assert baseline != list(run_mixing(corpus, margins, seed=1).selected)


@pytest.mark.parametrize(
    "margin, chances",
    [
        (
            Margin("source", "source", {"big": 1, "small": 1, "absent": 5}),
            [0.5, 1, 0, 0, 0],
        ),
        (Margin("source", "source", {"big": 9, None: 1}), [450 / 800, *[0.25] * 4]),
        (Margin("source", "source", smoothing=1), [0.5] * 5),
        (Margin("source", "source", smoothing=0), [300 / 800, 1, 1, 1, 1]),
    ],
)
def test_handles_undersupplied_unlisted_rare_and_null_levels(spark, margin, chances):
    sizes = [("big", 800), ("small", 100), ("rare", 50), (None, 50), ("rare", None)]
    rows = [
        {"doc_id": i, "source": name, "size": size}
        for i, (name, size) in enumerate(sizes)
    ]
    result = run_mixing(make_df(spark, SCHEMA, rows), [margin])
    assert list(result.probability) == pytest.approx(chances)


def test_each_small_source_gets_its_own_quota_under_skew(spark):
    sizes = {
        "hot": 600_000,
        None: 900,
        **{f"site{i}": 800 + i % 400 for i in range(1200)},
    }
    rows = [
        {"doc_id": i, "source": name, "size": sizes[name]}
        for i, name in enumerate(sizes)
    ]
    result = run_mixing(make_df(spark, SCHEMA, rows), [Margin("source", "source")])
    token_counts = np.array(list(sizes.values()))
    quotas = token_counts.sum() / 2 * token_counts**0.5 / (token_counts**0.5).sum()
    assert list(result.expected) == pytest.approx(list(quotas))


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_join_based_raking_meets_long_tail_quotas(spark, monkeypatch, broadcast_rows):
    sizes = {"hot": 300_000, None: 450, **{f"site{i}": 1 + i for i in range(1200)}}
    cells = [(name, "en", size) for name, size in sizes.items()]
    cells += [(name, None, size // 2 + 5) for name, size in sizes.items()]
    rows = [
        (i, "", name, lang, None, size) for i, (name, lang, size) in enumerate(cells)
    ]
    docs = make_df(spark, SCHEMA, rows)
    margins = [Margin("source", "source"), Margin("lang", "lang")]
    single_task_result = run_mixing(docs, margins, token_share=0.2)
    monkeypatch.setattr(mixing, "ONE_TASK_CELLS", 0)
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", broadcast_rows)
    result = run_mixing(docs, margins, token_share=0.2)
    assert list(result.probability) == pytest.approx(
        list(single_task_result.probability), abs=1e-3
    )
    assert result.expected.sum() == pytest.approx(0.2 * result.n_tokens.sum(), rel=1e-4)
    assert result.probability.max() == 1
    for name in ("source", "lang"):
        levels = result.groupby(name, dropna=False)[["n_tokens", "expected"]].sum()
        weights = levels.n_tokens**0.5
        quotas = np.minimum(
            levels.n_tokens, weights * (levels.expected / weights).median()
        )
        assert list(levels.expected) == pytest.approx(list(quotas), rel=1e-3)


def test_zero_token_level_is_sampled_by_other_margins(spark):
    docs = make_df(
        spark, SCHEMA, [(0, "", "web", "en", None, 10), (1, "", "blank", "en", None, 0)]
    )
    result = run_mixing(docs, [Margin("source", "source"), Margin("lang", "lang")])
    assert list(result.probability) == pytest.approx([0.5, 0.5])


def test_first_margin_takes_precedence_on_conflict(spark):
    docs = make_df(
        spark,
        SCHEMA,
        [(0, "", "web", "en", None, 10), (1, "", "books", "fr", None, 10)],
    )
    source_margin = Margin("source", "source", {"web": 3, "books": 1})
    result = run_mixing(
        docs, [source_margin, Margin("lang", "lang", {"en": 1, "fr": 3})]
    )
    assert list(result.probability) == pytest.approx([0.75, 0.25])


def test_small_sources_keep_quotas_when_their_language_is_upweighted(spark):
    small_source_rows = [
        (i, "", f"site{i}", "en" if i % 20 else "fr", None, 100) for i in range(1, 1201)
    ]
    docs = make_df(
        spark, SCHEMA, [(0, "", "hot", "en", None, 60_000), *small_source_rows]
    )
    result = run_mixing(docs, [Margin("source", "source"), Margin("lang", "lang")])
    weights = result.n_tokens**0.5
    assert list(result.expected) == pytest.approx(
        list(90_000 * weights / weights.sum())
    )


def test_default_mixture_on_sample_documents(sample):
    result = run_named_query(queries.corpus_mixture, sample)
    expected_tokens = result.probability * result.n_tokens
    assert expected_tokens.sum() == pytest.approx(result.n_tokens.sum() / 2, rel=0.01)
    # There are too few documents with a null topic to fill their quota, so all are selected.
    assert result[result.topic.isna()].probability.mean() > 0.99
    for name in ("source", "lang", "topic"):
        weights = result.groupby(name).n_tokens.sum() ** 0.5
        level_tokens = expected_tokens.groupby(result[name]).sum()
        assert (
            level_tokens / level_tokens.sum() - weights / weights.sum()
        ).abs().max() < 0.001
