"""Build grounded prompts, cited answers and citation payloads from retrieved chunks."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    size,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from doclake.functions import citations, text
from doclake.functions.arrays import bind_once
from doclake.operators.inference import ModelLoader, infer
from doclake.operators.requests import with_passages

SYSTEM_PROMPT = (
    "You help staff with questions about policies, procedures and contracts. "
    "Answer only from the context given with the question. "
    f'If the context is insufficient, say so with the words "{citations.ABSTENTION_PHRASE}". '
    "Cite the marker of a supporting passage, such as [CIT-01], for every claim."
)
NO_EVIDENCE_ANSWER = (
    f"There is {citations.ABSTENTION_PHRASE} in the documents to answer this question."
)

_SENTENCE_BREAK = rf"[{text.LINE_BREAK}]|(?<=[.!?]) "


class AnswerModel(Protocol):
    def draft(self) -> Column:
        """Return a nullable draft answer expression over the output columns of ``build_prompts``."""


@dataclass(frozen=True)
class ExtractiveModel:
    """Default offline model that quotes the best-matching sentence of the best-matching passage.

    If ``may_abstain`` is set, it abstains when no passage shares a term with the question.
    """

    may_abstain: bool = True

    def draft(self) -> Column:
        def quote_best_sentence(query_terms: Column, passage: Column) -> Column:
            sentences = split(
                citations.remove_markers(passage["chunk_text"]), _SENTENCE_BREAK
            )
            sentence = bind_once(
                sentences,
                lambda arr: get(
                    arr,
                    _best_match_index(text.count_matching_terms(query_terms, arr), arr),
                ),
            )
            return concat_ws(
                " ",
                text.strip_to_null(sentence),
                citations.format_marker(passage["position"]),
            )

        def quote_best_passage(
            query_terms: Column, texts: Column, match_counts: Column
        ) -> Column:
            best_passage = get("context", _best_match_index(match_counts, texts))
            quotation = bind_once(
                best_passage, lambda passage: quote_best_sentence(query_terms, passage)
            )
            if self.may_abstain:
                return when(array_max(match_counts) > 0, quotation).otherwise(
                    NO_EVIDENCE_ANSWER
                )
            return quotation

        def extract_answer(query_terms: Column, texts: Column) -> Column:
            return bind_once(
                text.count_matching_terms(query_terms, texts),
                partial(quote_best_passage, query_terms, texts),
            )

        return bind_once(
            _question_terms(),
            lambda query_terms: bind_once(
                "context.chunk_text", partial(extract_answer, query_terms)
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Adapter for a Python model. ``load`` returns a function mapping a list of prompts to answers."""

    load: ModelLoader
    batch_size: int = 8

    def draft(self) -> Column:
        prompt = concat_ws("\n\n", "system_text", "prompt_text")
        answerable_prompt = when(col("passage_count") > 0, prompt)
        return infer(answerable_prompt, self.load, "string", self.batch_size)


def with_context(
    requests: DataFrame, chunks: DataFrame, *extra_fields: str
) -> DataFrame:
    """Deduplicate requests and add ``context``: the published chunks retrieved, ordered by position."""
    chunk_lookup = chunks.select(
        "chunk_id", "document_id", "chunk_text", "citation_label", *extra_fields
    )
    return (
        with_passages(requests, "query_id", "retrieved_chunk_ids", chunk_lookup)
        .withColumn(
            "context", F.filter("passages", lambda passage: passage["is_published"])
        )
        .drop("passages")
    )


def build_prompts(requests: DataFrame) -> DataFrame:
    """Add the system prompt and a user prompt listing the question and each passage with its marker."""

    def format_passage(passage: Column) -> Column:
        return concat_ws(
            "",
            lit("\n"),
            citations.format_marker(passage["position"]),
            lit(" "),
            passage["chunk_text"],
            lit(" (source="),
            passage["citation_label"],
            lit(")"),
        )

    question = concat_ws("", lit("Question:\n"), "question_text", lit("\n\nContext:"))
    prompt = concat_ws("", question, transform("context", format_passage))
    return requests.withColumns(
        {
            "system_text": lit(SYSTEM_PROMPT),
            "prompt_text": prompt,
            "passage_count": size("context"),
        }
    )


def answer(
    prompts: DataFrame, model: AnswerModel = ExtractiveModel(), may_abstain: bool = True
) -> DataFrame:
    """Generate answers, adding ``response_text``, ``cited_chunk_ids`` and ``confidence``.

    Requests with no context get ``NO_EVIDENCE_ANSWER``. A draft must cite only passages in its
    context, or abstain if ``may_abstain`` is set. Any other draft falls back to ``ExtractiveModel``.
    Confidence is the fraction of question terms that occur in the cited passages.
    """
    valid_markers = transform(
        "context", lambda passage: citations.format_marker(passage["position"])
    )

    def null_if_ungrounded(draft: Column) -> Column:
        cited_markers = citations.extract_markers(draft)
        is_valid_abstention = citations.is_abstention(draft) & lit(may_abstain)
        is_grounded = when(size(cited_markers) == 0, is_valid_abstention).otherwise(
            size(array_except(cited_markers, valid_markers)) == 0
        )
        return when(is_grounded, draft)

    response = when(col("passage_count") == 0, NO_EVIDENCE_ANSWER).otherwise(
        coalesce(
            null_if_ungrounded(col("_draft")), ExtractiveModel(may_abstain).draft()
        )
    )
    cited_passages = F.filter(
        "context",
        lambda passage: col("response_text").contains(
            citations.format_marker(passage["position"])
        ),
    )

    def term_coverage(query_terms: Column) -> Column:
        match_count = text.count_matching_terms(
            query_terms, array(array_join("_cited.chunk_text", " "))
        )[0]
        return try_divide(match_count, size(query_terms))

    confidence = coalesce(bind_once(_question_terms(), term_coverage), lit(0.0))
    return (
        prompts.withColumn("_draft", model.draft())
        .withColumn("response_text", response)
        .withColumn("_cited", cited_passages)
        .withColumns(
            {
                "cited_chunk_ids": array_distinct("_cited.chunk_id"),
                "confidence": confidence,
            }
        )
        .drop("_draft", "_cited")
    )


def has_evidence() -> Column:
    """Return whether any passage in ``context`` shares a term with the question."""
    context_text = array_join("context.chunk_text", " ")
    return arrays_overlap(text.terms("question_text"), text.terms(context_text))


def citation_payload() -> Column:
    """Serialize ``context`` as the JSON array of citations that clients display with the answer."""
    entries = transform(
        "context",
        lambda passage: struct(
            citations.format_marker_name(passage["position"]).alias("marker"),
            passage["citation_label"].alias("label"),
            passage["document_id"].alias("document_id"),
            passage["chunk_id"].alias("chunk_id"),
            citations.extract_cited_page(passage["citation_label"]).alias("page"),
        ),
    )
    return to_json(entries, {"ignoreNullFields": "false"})


def _question_terms() -> Column:
    return array_distinct(text.terms("question_text"))


def _best_match_index(match_counts: Column, texts: Column) -> Column:
    """Return the index of the first text with the most matches, ranking texts with no terms last.

    ``texts`` should already be bound with ``bind_once``.
    """
    sort_keys = transform(
        match_counts,
        lambda count, index: struct(
            (-count).alias("shortfall"),
            ((count == 0) & ~text.has_term(texts[index])).alias("is_wordless"),
            index.alias("index"),
        ),
    )
    return array_min(sort_keys)["index"]
