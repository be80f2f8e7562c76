"""All names, numbers, addresses and credentials in these tests are fictitious."""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dawnpost.llm import masking
from dawnpost.llm.masking import mask_spans
from dawnpost.llm.pii import MODEL_CONF_KEY, PiiModel, default_model, find_pii, mask_pii
from dawnpost.llm.pii_examples import generate_synthetic_examples
from dawnpost.llm.pii_features import TOKEN_PATTERN
from dawnpost.llm.pii_patterns import Span, pattern_spans
from dawnpost.llm.span_crf import Candidates, Segment, SemiMarkovCRF
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    generate_text,
    with_edge_case_rows,
)
from tests.llm.plain import reference_mask_pii, reference_find_pii
from tests.support import settings as spark_settings

MASKING_CASES = {
    "Write to ann.lee@mail.example.org today.": "Write to [EMAIL] today.",
    "né 🎉 10.0.0.255 but not 10.0.0.256": "né 🎉 [IP] but not 10.0.0.256",
    "Pay 4111 1111 1111 1111, not 4111111111111112.": "Pay [CARD], not 4111111111111112.",
    "from 10.0.0.7 4111111111111111": "from [IP] [CARD]",
    "Ring +1 (202) 555-0143 or 202-555-0178.": "Ring [PHONE] or [LOCAL_PHONE].",
    "We met Dr. Mara Quill at 12 Alder Grove Road.": "We met Dr. [NAME] at [ADDRESS].",
    "Born on 3 March 1981, SSN 000-12-3456.": "Born on [BIRTH_DATE], SSN [ID_NUMBER].",
    "ask mara at example dot org about it": "ask [SPELLED_EMAIL] about it",
    "use password=0f3a9c1d77b2e4a6 to log in": "use password=[SECRET] to log in",
    'set token = "q7Zt2mLp09xKw3" first': 'set token = "[SECRET]" first',
    "the host 2001:db8::7334 is down": "the host [IPV6] is down",
    "Contact John Smith, 221B Baker St, London NW1 6XE.": "Contact [NAME], [ADDRESS].",
    "Sincerely, Maria Garcia": "Sincerely, [NAME]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "On 3 March 1981 it cost $12.50, up 4% since 10:30.",
    "The password is long, and the name of the token is unknown.",
    "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 of release 1.2.3.",
    "Dear Customer",
    "the name Windows Server",
    "return a::b + 1;",
]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"@.+-_ (a1٣", "a@b.c", "1.2.", "0255", "+44", "0000000"])
    )
)
def test_linear_time_patterns_match_reference(parts):
    assert pattern_spans("".join(parts)) == reference_find_pii("".join(parts))


def test_masks_pii_and_preserves_other_text(spark):
    rows = with_edge_case_rows(
        [
            *MASKING_CASES,
            *NON_PII_TEXTS,
            "a" * 300_000 + "@",
            "1" * 300_000,
            "+1" * 9_000,
        ]
    )
    expected = [(doc_id, MASKING_CASES.get(text, text)) for doc_id, text in rows]
    assert_adds_columns(
        mask_pii(create_documents_df(spark, rows, "pii")), ["masked_text"], expected
    )


def test_span_offsets_use_code_points_at_end_of_long_text(spark):
    prefix = f"🎉 {generate_text(50_000, 1)} "
    [row] = find_pii(
        create_documents_df(spark, [(1, f"{prefix}a@b.org and 202-555-0178")])
    ).collect()
    offset = len(prefix)
    assert row.pii == [
        ("email", offset, offset + 7),
        ("local_phone", offset + 12, offset + 24),
    ]


def test_detects_entities_across_chunk_boundaries():
    text = "".join(
        f"{generate_text(n % 7, n)} see {n + 1} Alder Grove Road, " for n in range(300)
    )
    [spans] = default_model().find([text])
    assert [text[s.start : s.end] for s in spans] == re.findall(
        r"\d+ Alder Grove Road", text
    )


def test_exact_match_precision_and_recall_on_held_out_spans():
    texts, labels = zip(*generate_synthetic_examples(1500, seed=99))
    expected = {(n, span) for n, spans in enumerate(labels) for span in spans}
    predicted = {
        (n, span)
        for n, spans in enumerate(default_model().find(texts))
        for span in spans
    }
    predicted -= {
        (n, span) for n, text in enumerate(texts) for span in pattern_spans(text)
    }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_precision_and_recall_on_handwritten_sentences():
    lines = (
        Path(__file__).with_name("pii_sentences.txt").read_text("utf-8").splitlines()
    )
    annotated_lines = [line for line in lines if not line.startswith("//")]
    annotation_re = re.compile(r"{(\w+):(.*?)}")
    expected = {
        (n, *match)
        for n, line in enumerate(annotated_lines)
        for match in annotation_re.findall(line)
    }
    texts = [annotation_re.sub(r"\2", line) for line in annotated_lines]
    predicted = {
        (n, span.kind, texts[n][span.start : span.end])
        for n, spans in enumerate(default_model().find(texts))
        for span in spans
    }
    assert len(texts) >= 100
    assert len(expected & predicted) >= 0.9 * len(predicted) and len(
        expected & predicted
    ) >= 0.9 * len(expected)


@pytest.fixture(scope="module")
def bare_names():
    examples = []
    for n in range(600):
        prefix = f"{generate_text(n % 5, n)} "
        name = generate_text(2, -n).title()
        span = Span("name", len(prefix), len(prefix + name))
        examples.append((f"{prefix}{name} {generate_text(n % 4, n + 0.5)}", [span]))
    return PiiModel.fit(examples, ["name"])


def test_custom_model_finds_names_without_nearby_digits_or_trigger_words(
    spark, bare_names
):
    templates = [
        "{} wrote to {}",
        f"dot {generate_text(200, 1)} {{}} wrote to {{}} {generate_text(200, 2)}",
    ]
    rows = [
        (n, text.format("Mara Quill", "Ann Lee")) for n, text in enumerate(templates)
    ]
    expected = [
        (n, text.format("[NAME]", "[NAME]")) for n, text in enumerate(templates)
    ]
    assert_adds_columns(
        mask_pii(create_documents_df(spark, rows), bare_names),
        ["masked_text"],
        expected,
    )


def test_saved_model_is_loaded_without_refitting(
    spark, bare_names, tmp_path, monkeypatch
):
    bare_names.save(spark, str(tmp_path / "model"))
    monkeypatch.delattr("dawnpost.llm.pii.default_model")
    with spark_settings(spark, {MODEL_CONF_KEY: str(tmp_path / "model")}):
        result = find_pii(create_documents_df(spark, [(1, "ask Mara Quill now")]))
    assert_adds_columns(result, ["pii"], [(1, [("name", 4, 14)])])


def test_pruned_decoding_matches_decoding_every_chunk(bare_names, monkeypatch):
    texts = [text for text, _ in generate_synthetic_examples(400, seed=7)]
    texts += [
        "",
        " ".join(f"{generate_text(n % 150, n)} {text}" for n, text in enumerate(texts)),
    ]
    base_model = default_model()
    rng = np.random.default_rng(0)
    parameters = base_model.field.weights, base_model.field.transitions
    perturbed_crf = SemiMarkovCRF(
        *(param + rng.normal(0, 0.7, param.shape) for param in parameters)
    )
    models = [
        base_model,
        bare_names,
        PiiModel(base_model.kinds, base_model.lexicon, perturbed_crf),
    ]
    actual = [model.find(texts) for model in models]

    def allow_all_starts(_, texts):
        return [np.ones(len(TOKEN_PATTERN.findall(text)), bool) for text in texts]

    monkeypatch.setattr(PiiModel, "_possible_starts", allow_all_starts)
    assert actual == [model.find(texts) for model in models]


def test_overlapping_spans_are_masked_once():
    assert (
        mask_spans("a +123 b", [Span("card", 3, 6), Span("phone", 2, 5)])
        == "a [PHONE] b"
    )


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*". -+7é", "1.1.1.", ".1.1.1", "4" + "1" * 15, "+1234", "@b.c"]
        )
    )
)
def test_incremental_rescan_matches_full_rescan(parts):
    text = "".join(parts)
    assert mask_spans(text, pattern_spans(text)) == reference_mask_pii(text)


def test_cascading_matches_in_large_text_need_few_scans(monkeypatch):
    spans_of_kind = masking.spans_of_kind
    scanned_lengths = []

    def record_scan(kind, text, offset):
        scanned_lengths.append(len(text))
        return spans_of_kind(kind, text, offset)

    monkeypatch.setattr(masking, "spans_of_kind", record_scan)
    text = "10.0.0.7 " + "4111111111111111.1.1.1.7 " * 40_000
    assert mask_spans(text, pattern_spans(text)) == "[IP] " + "[CARD].[IP] " * 40_000
    assert sum(scanned_lengths) < 3 * len(text)


def test_empty_input(spark):
    assert find_pii(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_crf_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    num_tokens = 5
    max_length = 3
    num_labels = 3
    shape = (1, num_tokens, max_length)
    spans = Candidates(rng.integers(20, size=(2, *shape)), rng.random(shape) < 0.8)
    crf = SemiMarkovCRF(
        rng.normal(size=(20, num_labels)), rng.normal(size=(num_labels, num_labels))
    )

    def iter_segmentations(start):
        if start == num_tokens:
            yield []
        for end in range(start + 1, min(num_tokens, start + max_length) + 1):
            for label in range(num_labels):
                if (
                    spans.allowed[0, start, end - start - 1]
                    if label
                    else end == start + 1
                ):
                    yield from (
                        [Segment(label, start, end), *rest]
                        for rest in iter_segmentations(end)
                    )

    def count_features(segmentation):
        feature_counts = np.zeros_like(crf.weights)
        transition_counts = np.zeros_like(crf.transitions)
        for label, start, end in segmentation:
            np.add.at(
                feature_counts[:, label],
                spans.features[:, 0, start, end - start - 1],
                label > 0,
            )
        for pair in pairwise([0, *(segment.label for segment in segmentation)]):
            transition_counts[pair] += 1
        return np.append(feature_counts, transition_counts)

    segmentations = list(iter_segmentations(0))
    counts = np.array(list(map(count_features, segmentations)))
    potentials = np.exp(counts @ np.append(crf.weights, crf.transitions))
    entities = [
        [segment for segment in segmentation if segment.label]
        for segmentation in segmentations
    ]
    assert crf.decode(spans) == [entities[potentials.argmax()]]
    (feature_ids, weight_grads), (_, transition_grads) = crf.gradient(
        spans, entities[-1:]
    )
    gradient = np.append(np.eye(20)[:, feature_ids] @ weight_grads, transition_grads)
    assert gradient == pytest.approx(
        potentials @ counts / potentials.sum() - counts[-1], abs=1e-4
    )
