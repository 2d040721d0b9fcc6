"""One end-to-end campaign run.

Each stage is computed once, written under ``out``, and read back by the
stages after it, so no stage recomputes another's plan and a rerun can start
from any stored stage. The stages are those a targeting team runs for one
campaign: features and populations, the propensity model, scores, the ranked
and contact lists, tags, the tiered audience with its hand-over packs, the
delivery list, and the backtest reports.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.plans import audiences, features, lists, measurement, model, population, tags
from audience_engine.sources.tables import Tables
from audience_engine.sources.text import export_tsv, save_table

log = logging.getLogger("audience_engine")


def run_campaign(spark: SparkSession, root: str, out: str, as_of=S.AS_OF, policy: S.SuppressionPolicy = S.ROUND3,
                 model_settings: S.ModelSettings = S.ModelSettings(), holdout_days=S.HOLDOUT_DAYS,
                 label_end=S.LABEL_END) -> dict[str, DataFrame]:
    """Run every stage for one campaign; returns the stored stage tables by name."""
    t = Tables(spark, root)
    stored: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored[name] = save_table(df, os.path.join(out, name))
        return stored[name]

    matrix = keep("feature_matrix", features.feature_matrix(t.profiles, t.order_lines, t.luxury_skus,
                                                             t.payments, t.traffic, as_of))
    eligible = keep("eligible", population.eligible_population(t.profiles, t.order_lines, as_of))
    scoring = keep("scoring_population", population.scoring_population(eligible, t.bookings, holdout_days, label_end))
    labelled = keep("training_table", population.training_set(eligible, t.bookings, holdout_days, label_end)
                    .join(matrix, "acct", "inner"))
    export_tsv(labelled, os.path.join(out, "training_table_tsv"), header=True)

    names = model.feature_names(labelled)
    split = model.split_train_test(labelled, model_settings.test_fraction, model_settings.seed)
    fitted = model.train_propensity(split.where(F.col("split") == "train"), names, model_settings)
    model.save_model(fitted, os.path.join(out, "model"))
    keep("feature_importance", model.feature_importance(fitted, names))
    test = split.where(F.col("split") == "test")
    log.info("test split: %s", model.evaluate(model.score_accounts(fitted, test).join(test.select("acct", "label"), "acct")))
    keep("in_sample_check", model.check_model(fitted, labelled))

    scores = keep("scores", model.score_accounts(fitted, matrix.join(scoring, "acct", "left_semi")))
    visitors = lists.site_visitors(t.finance_events, as_of)
    ranked = keep("ranked", lists.ranked_list(scores.select("acct", "prob1"), visitors, policy.score_cutoff,
                                              features=matrix))
    contacts = keep("contacts", lists.contact_list(ranked, t.bookings, t.traffic, as_of, policy, holdout_days))
    export_tsv(contacts.select("idx", "acct", *(["mall_last_visit"] if policy.emit_last_visit else [])),
               os.path.join(out, "contacts_tsv"))

    catalog = keep("tag_catalog", tags.tag_catalog(t.finance_events, t.fin_trades, t.holdings, as_of))
    audience = keep("audience", audiences.tiered_audience(contacts, catalog, seed=model_settings.seed))
    keep("packs", audiences.delivery_packs(audience))
    delivery = keep("delivery", lists.delivery_list(audience, t.bookings, t.profiles, as_of))
    delivery.write.mode("overwrite").text(os.path.join(out, "delivery_txt"))

    truth_end = max(holdout_days) + _dt.timedelta(days=1)
    truth = population.holdout_truth(t.bookings, min(holdout_days), truth_end)
    keep("bucket_response", measurement.bucket_response(ranked))
    keep("recall_at_k", measurement.recall_at_k(truth, {"ranked": ranked.select("acct", "rn"),
                                                        "contact": contacts.select("acct", "idx")}, 300_000))
    keep("tag_backtest", measurement.tag_backtest(contacts, catalog, truth, tags.TAG_NAMES))
    return stored
