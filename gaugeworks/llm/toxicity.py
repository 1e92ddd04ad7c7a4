"""Score toxicity using weak supervision.

Lexicon and regex labeling functions vote on every document. A label model estimates the
reliability of each function from the votes across the corpus, and a logistic regression is trained
on its posteriors. Known labels anchor the label model and are used to mine corpus-specific slurs.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gaugeworks.llm.batches import Batches, map_texts, split_batches
from gaugeworks.llm.corpus import (
    get_binary_labels,
    sample_by_hash,
    select_document_texts,
)
from gaugeworks.llm.label_model import LabelModel, sigmoid
from gaugeworks.llm.lexicons import EncodedWords, mine_terms
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import interim_store

# Common abusive terms, grouped by category or language.
LEXICONS = {
    "intellect": "cretin dimwit dumb fool idiot* imbecile moron* stupid*".split(),
    "worth": "clown coward creep freak jerk loser* pathetic useless worthless".split(),
    "disgust": "disgusting filth* garbage parasite scum* trash vermin vile".split(),
    "profanity": "asshole bastard bitch* bullshit cunt dickhead fuck* shit slut whore".split(),
    "french": "abruti connard connasse crétin enculé imbécile ordure salaud salope".split(),
    "german": "abschaum arschloch drecksau dummkopf hurensohn schlampe trottel wichser".split(),
    "spanish": "cabrón escoria estúpido gilipollas imbécil mierda pendejo puta".split(),
}
# RE2 patterns for abuse that single-word matching cannot detect.
PATTERNS = {
    "name_calling": r"(?i)\byou('re| are) (such|nothing but|a complete|a total) ",
    "threat": r"(?i)\b(kill yourself|go die|(will|gonna) (kill|hurt|beat) you)\b",
    "dismissal": r"(?i)\b(shut up|go to hell|screw you|nobody (likes|wants) you)\b",
    "masked_word": r"(?i)\b[a-z][*#!]{1,3}(ck|t|tch|hole)\b",
    "shouting": r"([A-Z]{3,} ){2}[A-Z]{3,}!",
}
_MINED_LEXICONS = 3
_MINED_TERMS = 3_000
_RIDGE = 0.1


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per lexicon and pattern, plus two for lexicon hit count and density."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """Labeling function names, in the column order of the vote matrix."""
        return ["repeated", "dense", *self.lexicons, *self.patterns]

    def examine(
        self, text: pa.Array, terms: Sequence[str] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's binary votes and classifier features, with indicators for ``terms``."""
        words = EncodedWords(text)
        lexicons = list(self.lexicons.values())
        lexicon_terms = [term for lexicon in lexicons for term in lexicon]
        counts = words.count([lexicon_terms, *lexicons, *zip(terms)])
        hits, lexicon_hits, term_hits = np.split(counts, [1, 1 + len(lexicons)], axis=1)
        hit_percent = 100 * hits / words.per_text[:, None]
        matches = [
            pc.match_substring_regex(text, pattern)
            for pattern in self.patterns.values()
        ]
        votes = np.column_stack(
            [hits >= 2, hit_percent >= 0.5, lexicon_hits > 0, *matches]
        )
        # Cap both values so a high hit count in a very long text cannot outweigh a low density.
        log_hits = [np.log1p(np.minimum(value, 4)) for value in (hits, hit_percent)]
        features = np.column_stack(
            [np.ones(len(text)), *log_hits, hits >= 2, *matches, term_hits > 0]
        )
        return votes.astype(float), features


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on the full text.

        Null and empty texts score the same as any text with no sign of abuse, and identical texts
        get identical scores. Rows are deduplicated by ``doc_id``, null IDs are dropped, and other
        columns are ignored. Empty input returns an empty DataFrame.
        """

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                score = self._scores(batch["text"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": score})

        return map_texts(
            select_document_texts(docs), score_batches, "doc_id bigint, score double"
        )

    def keep_below(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose ``text`` scores below ``threshold``, with all columns unchanged.

        Rows are filtered within each partition to avoid a shuffle. Null text is scored as empty.
        """

        def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield batch.filter(
                    self._scores(batch["text"].fill_null("")) < threshold
                )

        return map_texts(docs, filter_batches, docs.schema)

    def _scores(self, text: pa.Array) -> np.ndarray:
        return sigmoid(self.voters.examine(text, self.terms)[1] @ self.weights)


def train(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    training_documents: int = 20_000,
    max_classifier_terms: int = 200,
) -> ToxicityModel:
    """Train a toxicity model on a corpus and possibly empty ``labels`` (``doc_id``, ``toxic``).

    The label model is fitted on the votes for all documents. Lexicons are mined from up to roughly
    ``training_documents`` labeled documents, and the classifier is fitted on a similarly capped
    sample with posterior labels. Null labels are ignored. If the corpus is empty, the model gives
    every text a low score.
    """
    docs = select_document_texts(docs)
    with interim_store(docs.sparkSession) as store:
        labels = store(get_binary_labels(labels, "toxic"))
        examples = lookup(
            docs, sample_by_hash(labels, "doc_id", training_documents), "doc_id"
        )
        mined_terms = mine_terms(
            examples.withColumn("marked", col("label") == 1), 0.8, _MINED_TERMS
        )
        mined_lexicons = {
            f"mined_{n}": mined_terms[n::_MINED_LEXICONS]
            for n in range(_MINED_LEXICONS)
        }
        lfs = LabelingFunctions({**lexicons, **mined_lexicons}, patterns)
        label_model = _fit_label_model(
            _apply_labeling_functions(docs, lfs).join(labels, "doc_id", "left"), lfs
        )

        sample = sample_by_hash(docs, "doc_id", training_documents)
        sample = store(_with_posterior(sample, lfs, label_model))
        pseudo_labeled = sample.withColumn("marked", col("posterior") > 0.5)
        terms = mine_terms(pseudo_labeled, 0.8, max_classifier_terms)
        return ToxicityModel(
            lfs, label_model, terms, _fit_classifier(sample, lfs, terms)
        )


def _apply_labeling_functions(docs: DataFrame, lfs: LabelingFunctions) -> DataFrame:
    def compute_votes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            packed = np.packbits(lfs.examine(batch["text"])[0] > 0, axis=1)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "votes": list(map(bytes, packed))}
            )

    return map_texts(docs, compute_votes, "doc_id bigint, votes binary")


def _fit_label_model(votes_df: DataFrame, lfs: LabelingFunctions) -> LabelModel:
    # The number of collected patterns is bounded by the labeling function count, not corpus size.
    patterns = sorted(votes_df.groupBy("votes", "label").count().collect(), key=repr)
    votes = np.zeros((len(patterns), len(lfs.names)))
    for row, pattern in zip(votes, patterns):
        row[:] = np.unpackbits(
            np.frombuffer(pattern["votes"], np.uint8), count=len(row)
        )
    counts, labels = (
        np.array([p[name] for p in patterns], float) for name in ("count", "label")
    )
    return LabelModel.fit(votes, counts, labels)


def _with_posterior(
    docs: DataFrame, lfs: LabelingFunctions, label_model: LabelModel
) -> DataFrame:
    def label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            posterior = label_model.posterior(lfs.examine(batch["text"])[0])
            yield batch.append_column("posterior", pa.array(posterior))

    return map_texts(
        docs, label_batches, "doc_id bigint, text string, posterior double"
    )


def _fit_classifier(
    sample: DataFrame, lfs: LabelingFunctions, terms: Sequence[str]
) -> np.ndarray:
    """Fit a logistic regression on soft labels, pre-aggregating documents by feature vector."""

    def featurize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = [row.tobytes() for row in lfs.examine(batch["text"], terms)[1]]
            yield pa.record_batch(
                {"features": features, "posterior": batch["posterior"]}
            )

    features_df = map_texts(
        sample, featurize_batches, "features binary, posterior double"
    )
    rows = sorted(
        features_df.groupBy("features").agg(count("*"), F.sum("posterior")).collect()
    )
    # Add one empty, non-toxic example so the fit is well defined for any sample.
    rows.append((lfs.examine(pa.array([""]), terms)[1].tobytes(), 1, 0.0))
    features = np.array([np.frombuffer(row[0]) for row in rows])
    doc_counts, toxic_counts = (np.array([row[i] for row in rows]) for i in (1, 2))
    return _fit_logistic_newton(features, doc_counts, toxic_counts)


def _fit_logistic_newton(
    features: np.ndarray, doc_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        penalty = _RIDGE / 2 * weights @ weights
        return doc_counts @ np.logaddexp(0, margins) - toxic_counts @ margins + penalty

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        scores = sigmoid(features @ weights)
        gradient = features.T @ (doc_counts * scores - toxic_counts) + _RIDGE * weights
        hessian = (features.T * (doc_counts * scores * (1 - scores))) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
