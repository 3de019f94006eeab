"""Query name to job function, for tests that run every job."""

from tickerpulse.plans import approx, ingest, news, plays, prices, profiles, reactions, reviews, sentiment, streams

JOBS = {}
for _module in (news, prices, reactions, plays, profiles, reviews, ingest, approx, sentiment, streams):
    for _name, _fn in vars(_module).items():
        if callable(_fn) and getattr(_fn, "__module__", None) == _module.__name__ \
                and not _name.startswith("_") and _name[0].islower():
            JOBS.setdefault(_name, _fn)
