"""Summarise the assistant's recommended actions and check that their policy quotes are grounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    contains,
    exists,
    ifnull,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    translate,
)

from latecast.functions.shapes import compute_once, explode_variants, record
from latecast.functions.text import (
    SPACE_CHARS,
    normalize_text,
    is_blank,
    render_template,
    trimmed,
    strip_heading,
)
from latecast.operators.chunking import get_latest_snapshots
from latecast.operators.joins import lookup_join
from latecast.operators.replies import HORIZONS, TOOL_SPECS, parse_replies

HORIZON_TITLES = dict(zip(HORIZONS, ("Right away", "Within weeks", "Over months")))


def parse_recommendation_replies(outputs: DataFrame) -> DataFrame:
    """Return the parsed, non-empty recommendation replies with their `narrative` and numbered records."""
    numbered_records = transform(
        "records", lambda action, index: action.withField("position", index + 1)
    )
    return (
        parse_replies(outputs, ["recommend"])
        .select(
            "output_id",
            "doc_id",
            "summary",
            compute_once(numbered_records).alias("records"),
        )
        .where("size(records) > 0")
        .withColumn("narrative", strip_heading("summary"))
        .drop("summary")
    )


def digest(replies: DataFrame, min_actions: int = 3) -> DataFrame:
    """List the actions per reply and horizon in their original order, flagging counts of at least `min_actions`."""
    horizons = explode_variants(
        {"category": horizon, "actions": _filter_actions_by_horizon(horizon)["action"]}
        for horizon in HORIZONS
    )
    return replies.select("output_id", "narrative", horizons).selectExpr(
        "output_id",
        "category",
        "actions",
        "size(actions) AS action_count",
        f"size(actions) >= {min_actions} AS enough",
        "narrative",
    )


def render_markdown(replies: DataFrame) -> DataFrame:
    """Render each reply as a `markdown` page listing every action with its evidence and policy quote."""

    def render_bullet(action: Column) -> Column:
        template = "- **{action}** [{dimension}]: {action_desc}\n  - Evidence: {supporting_data}\n  - Policy: {sla_reference}"
        return render_template(
            template,
            **{field: action[field] for field in TOOL_SPECS["recommend"].required},
        )

    blocks = [lit("### Recommended actions"), nullif("narrative", lit(""))]
    for horizon, title in HORIZON_TITLES.items():
        bullets = array_join(
            transform(_filter_actions_by_horizon(horizon), render_bullet), "\n"
        )
        blocks += [
            lit(f"#### {title}"),
            ifnull(nullif(bullets, lit("")), lit("Nothing proposed.")),
        ]
    return replies.select("output_id", concat_ws("\n\n", *blocks).alias("markdown"))


def sample_evaluation_topics(replies: DataFrame, max_per_horizon: int = 2) -> DataFrame:
    """Select the first valid actions with a quote per reply and horizon, adding `primary_dimension` and `retrieval_query`."""
    actions_with_quotes = F.filter(
        "records",
        lambda action: TOOL_SPECS["recommend"].is_valid(action)
        & ~is_blank(action["sla_reference"]),
    )

    def take_first_actions(horizon: str) -> Column:
        return F.slice(
            F.filter("quoted", lambda action: action["category"] == horizon),
            1,
            max_per_horizon,
        )

    sampled_actions = inline(concat(*map(take_first_actions, HORIZONS)))
    topics = replies.withColumn("quoted", actions_with_quotes).select(
        "output_id", "doc_id", sampled_actions
    )
    dimension = trimmed(translate(substring_index("dimension", " + ", 1), "_", " "))
    query = render_template("{primary_dimension}: {supporting_data}").alias(
        "retrieval_query"
    )
    return topics.withColumn("primary_dimension", dimension).select("*", query)


def check_quote_grounding(outputs: DataFrame, documents: DataFrame) -> DataFrame:
    """Check whether each policy quote is grounded in the latest snapshot of the referenced document.

    A quote is grounded if any word 4-gram matches, or any trigram after removing a prefix like 'SLA 4.2'.
    Each reply is joined to its document once, before its quotes are exploded, and unreferenced
    documents are filtered out first to avoid shuffling them.
    """
    quotes = transform(
        F.filter("records", lambda action: ~is_blank(action["sla_reference"])),
        lambda action: record(
            {
                "position": action["position"],
                "quote": normalize_text(action["sla_reference"]),
            }
        ),
    )
    reply_quotes = parse_recommendation_replies(outputs).select(
        "output_id", "doc_id", quotes.alias("quotes")
    )
    referenced_doc_ids = outputs.where("tool = 'recommend'").select("doc_id").distinct()
    sources = get_latest_snapshots(
        lookup_join(documents, referenced_doc_ids, ["doc_id"], "left_semi")
    )
    sources = sources.select("doc_id", lower("body").alias("source"))

    def check_quote(entry: Column) -> Column:
        is_grounded = exists(
            _build_quote_ngrams(entry["quote"]), lambda ngram: contains("source", ngram)
        )
        return record({"position": entry["position"], "grounded": is_grounded})

    results = lookup_join(reply_quotes, sources, ["doc_id"]).select(
        "output_id", "doc_id", inline(transform("quotes", check_quote))
    )
    return results.selectExpr(
        "output_id", "position", "doc_id", "ifnull(grounded, false) AS grounded"
    )


def _filter_actions_by_horizon(horizon: str) -> Column:
    """Return records with a non-null action in the given horizon, accepting category variants like 'Quick Win'."""
    return F.filter(
        "records",
        lambda action: action["action"].isNotNull()
        & (translate(lower(action["category"]), " ", "-") == horizon),
    )


def _build_quote_ngrams(quote: Column) -> Column:
    """Build the word n-grams used to check a quote's grounding, with words joined by single spaces.

    Only the first 4-gram is needed, because every later one contains one of the trigrams.
    """
    normalized_quote = regexp_replace(quote, f"[{SPACE_CHARS}]+", " ")
    first_four_gram = regexp_extract_all(
        normalized_quote, lit(r"\A[^ ]++(?: [^ ]++){3}"), 0
    )
    without_prefix = regexp_replace(normalized_quote, r"\A(?:sla [0-9.]+)?", " ")
    return concat(
        regexp_extract_all(without_prefix, lit(" (?=([^ ]++ [^ ]++ [^ ]++))"), 1),
        first_four_gram,
    )
