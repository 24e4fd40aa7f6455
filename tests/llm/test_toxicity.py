"""Test the clause grammar and lexicon training. The abusive sentences are synthetic."""

import random
from itertools import product

import pytest

from kitroom.llm.abuse_lexicon import PRIOR_WEIGHTS
from kitroom.llm.clause_grammar import (
    CASCADE,
    MARKS,
    PLAIN,
    SYMBOLS,
    ClauseGrammar,
    Context,
    path_weight,
)
from kitroom.llm.corpus import read_corpus_table
from kitroom.llm.jobs import lexicon_for, toxicity_report
from kitroom.llm.toxicity import THRESHOLD, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpora import index_by_id, documents, sample_table
from tests.support import SEED, assert_same_rows, make_df, sample_dir, values

LABEL_SCHEMA = "doc_id long, toxic int"
ABUSIVE = [
    "You are an idiot.",
    "you’re TRASH",
    "What a complete moron!",
    "I will kill you.",
    "Go kill yourself",
    "I do not care, you idiot.",
    'She said "hello." You are an idiot.',
    "You look like a hopeless loser.",
    "You people are garbage.",
    "Tú eres un idiota.",
    "Te voy a matar.",
    "Tu es vraiment un abruti.",
    "Je vais te tuer.",
    "Du bist ein Idiot.",
    "Ich werde dich töten.",
]
HARMLESS = [
    "You are not an idiot.",
    "She said that you are an idiot.",
    'The sign read "you idiot" in red.',
    "I will never hurt you.",
    "Kill the process and restart it.",
    "Smoking can slowly kill you.",
    "The trash is collected on Mondays.",
    "Thank you. Clown shoes are big.",
    "You dumbfound me.",
    "Can you take out the trash?",
    "They collect trash on Mondays. Trash must be sorted. Put the trash out by seven.",
    "I don't think that you are an idiot.",
    "Tú no eres un idiota.",
    "Dijo que tú eres un idiota.",
    "Tu n'es pas un idiot.",
    "Je ne vais pas te tuer.",
    "Du bist kein Idiot.",
    "Sie sagte, du bist ein Idiot.",
    "",
    None,
]


@pytest.fixture(scope="module")
def scores(spark):
    texts = ABUSIVE + HARMLESS
    return dict(
        zip(texts, values(score_toxicity(documents(spark, texts)), "score", "doc_id"))
    )


@pytest.mark.parametrize("text", ABUSIVE + HARMLESS)
def test_toxicity_depends_on_clause_context(scores, text):
    assert 0 < scores[text] <= 1
    assert (scores[text] >= THRESHOLD) == (text in ABUSIVE)


def test_clause_context_still_applies_after_training_on_standalone_insults(spark):
    data_dir = sample_dir("sf0.1")
    lexicon = lexicon_for(read_corpus_table(spark, data_dir, "documents"), data_dir)
    assert (
        lexicon["trash"] > PRIOR_WEIGHTS["trash"]
        and lexicon["idiot"] > PRIOR_WEIGHTS["idiot"]
    )
    filtered_df = drop_toxic(documents(spark, ABUSIVE + HARMLESS), lexicon)
    assert values(filtered_df, "text", "doc_id") == HARMLESS


def enumerate_accepting_paths(transducer, symbols):
    paths = [(transducer.start, "", PLAIN)]
    for symbol in symbols:
        paths = [
            (next_state, output + emitted, factors | factor)
            for state, output, factors in paths
            for next_state, emitted, factor in transducer.arcs(state, symbol)
        ]
    return [
        (output, factors)
        for state, output, factors in paths
        if transducer.accepts(state)
    ]


def brute_force_best_path(symbols, weights):
    paths = [(symbols, PLAIN)]
    for transducer in CASCADE:
        paths = [
            (output, factors | new_factors)
            for input_symbols, factors in paths
            for output, new_factors in enumerate_accepting_paths(
                transducer, input_symbols
            )
        ]
    matches = [
        (position, (path_weight(context, weights), context))
        for output, context in paths
        for position, symbol in enumerate(output)
        if symbol in MARKS
    ]
    return dict(sorted(matches))


def test_composed_grammar_matches_brute_force_best_path():
    rng = random.Random(SEED)
    weights = {factor.key: rng.uniform(0.1, 5) for factor in Context}
    grammar = ClauseGrammar(weights)
    short_inputs = (
        symbols for length in range(4) for symbols in product(SYMBOLS, repeat=length)
    )
    long_inputs = (rng.choices(SYMBOLS, k=rng.randint(4, 10)) for _ in range(3000))
    for symbols in map("".join, [*short_inputs, *long_inputs]):
        assert grammar.matches(symbols) == brute_force_best_path(symbols, weights)


def test_detects_targeted_insult_in_long_text(spark):
    padding = "And so on. " * 200_000
    texts = [f"{padding}You are an idiot.", f"{padding}The trash is by the clown."]
    assert values(drop_toxic(documents(spark, texts)), "doc_id") == [1]


def test_precision_and_recall_on_held_out_sample_labels(spark):
    report = index_by_id(toxicity_report(spark, sample_dir("sf0.1")))
    outcomes = [
        (label["toxic"], report[label["doc_id"]]["predicted"])
        for label in sample_table("labels", "sf0.1")
        if report[label["doc_id"]]["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    # Allow for label noise: about 5% of the texts labelled toxic contain no abuse.
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    for table, columns in {
        "documents": ["*"],
        "labels": ["doc_id", flipped_label_expr],
    }.items():
        df = spark.read.parquet(f"{sample_dir('sf0.01')}/{table}.parquet").selectExpr(
            columns
        )
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    original = index_by_id(toxicity_report(spark, sample_dir("sf0.01")))
    assert_same_rows(toxicity_report(spark, str(tmp_path)), original.values())


def test_trained_lexicon_flags_new_insults_and_allows_harmless_terms(spark):
    toxic = [f"such a zorblat{suffix} {i}" for i, suffix in enumerate("aeiouy" * 2)]
    clean = [f"you play a clown {i}" for i in range(40)]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(52)] + [
        (1, None),
        (None, 1),
    ]
    lexicon = learn_lexicon(
        documents(spark, toxic + clean), make_df(spark, LABEL_SCHEMA, labels)
    )
    held_out_df = documents(spark, ["Zorblatissimo!", "You are no clown"])
    assert values(drop_toxic(held_out_df, lexicon), "text") == ["You are no clown"]


def generate_synthetic_words(count):
    return list(map("".join, product("bdgkmptz", "aeiou", "lmnrsvxz", "aeiou")))[:count]


def train_lexicon(spark, toxic, clean):
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    return learn_lexicon(
        documents(spark, toxic + clean), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_training_counts_near_duplicates_of_long_toxic_text_once(spark):
    insults = ["zorblat", "quenouf", "vrixto"]
    words = generate_synthetic_words(1500)
    toxic = [f"{insult} {i}" for i, insult in enumerate(insults * 12)]
    clean = [f"bonjour {i}" for i in range(400)]
    near_duplicates = [f"{'. '.join(words)}. zorblat {i}" for i in range(1000, 1300)]
    lexicon = train_lexicon(spark, toxic + near_duplicates, clean)
    held_out_df = documents(spark, [f"quel {word}" for word in insults + words])
    assert drop_toxic(held_out_df, lexicon).count() == len(words)
    assert drop_toxic(held_out_df.filter(f"doc_id < {len(insults)}"), lexicon).isEmpty()
    assert lexicon == pytest.approx(
        train_lexicon(spark, toxic + near_duplicates[:1], clean)
    )


def test_training_learns_every_predictive_term(spark):
    insults = generate_synthetic_words(1200)
    toxic = [f"{insult}{'!' * n_marks}" for insult in insults for n_marks in range(7)]
    clean = [f"bonjour {i}" for i in range(20_000)]
    assert (
        drop_toxic(
            documents(spark, insults), train_lexicon(spark, toxic, clean)
        ).count()
        == 0
    )


def test_near_duplicates_retain_distinct_labels_and_insults(spark):
    words = generate_synthetic_words(1200)
    insults = ["zorblat", "quenouf"]
    pages = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    toxic = [f"{page}. {insult}" for page in pages for insult in insults]
    lexicon = train_lexicon(spark, toxic, pages + [f"bonjour {i}" for i in range(100)])
    assert (
        values(drop_toxic(documents(spark, [*insults, pages[0]]), lexicon), "text")
        == pages[:1]
    )


def test_trained_lexicon_can_flag_reported_speech_and_standalone_mild_insults(spark):
    toxic = [
        f"{text} {n}"
        for text in ("he said you are an idiot", "trash")
        for n in range(30)
    ]
    lexicon = train_lexicon(spark, toxic, [f"bonjour {i}" for i in range(200)])
    texts = [
        "She said that you are an idiot.",
        "Trash.",
        "You are not an idiot.",
        "Clown shoes.",
    ]
    assert (
        values(drop_toxic(documents(spark, texts), lexicon), "text", "doc_id")
        == texts[2:]
    )
    assert lexicon[Context.REPORTED.key] > PRIOR_WEIGHTS[Context.REPORTED.key]


def test_uninformative_labels_leave_prior_weights_unchanged(spark):
    rng = random.Random(SEED)
    vocabulary = generate_synthetic_words(1600)
    texts = [" ".join(rng.choices(vocabulary, k=20)) for _ in range(600)]
    assert train_lexicon(spark, texts[:300], texts[300:]) == PRIOR_WEIGHTS


def test_training_without_labels_returns_prior_weights(spark):
    assert (
        learn_lexicon(documents(spark, ABUSIVE), make_df(spark, LABEL_SCHEMA, []))
        == PRIOR_WEIGHTS
    )
