"""Reference SQL by query name, collected from the query modules."""

from __future__ import annotations

from tickerpulse.plans import ingest, news, plays, prices, profiles, reactions, reviews


def _collect() -> dict[str, str]:
    out = {}
    for module in (news, prices, reactions, plays, profiles, reviews, ingest):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                query = name[: -len("_SQL")].lower()
                if query not in ("fold", "norm", "compact_date", "daily_mentions"):
                    out[query] = value
    return out


REFERENCE_SQL = _collect()

# Streaming and merge jobs finish equal to a batch query.
REFERENCE_SQL.update({
    "mention_counts_stream": REFERENCE_SQL["mention_counts"],
    "mention_month_upsert": REFERENCE_SQL["monthly_mentions"],
    "review_word_counts_stream": REFERENCE_SQL["review_word_counts"],
    "reaction_stream": REFERENCE_SQL["mention_reactions"],
    "daily_mentions_stream": news.DAILY_MENTIONS_SQL,
})
