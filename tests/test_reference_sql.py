"""Each job against its DuckDB reference query over the same tables."""

import pytest

from logpolicy.plans import evaluate, examples, export, learn, prepare, profile
from tests.compare import assert_same, data_root, duck

JOBS = [
    (prepare, "clean_decisions"), (prepare, "decision_field_rejects"), (prepare, "labelled_holdout"),
    (prepare, "import_csv_logs"), (profile, "feature_level_profile"), (evaluate, "policy_uplift_intervals"),
    (profile, "outcome_counts"), (profile, "action_outcome_counts"), (profile, "holdout_outcome_counts"),
    (profile, "decision_totals"), (profile, "ticket_level_counts"), (profile, "slot_level_counts_by_outcome"),
    (profile, "action_price_stats"), (profile, "action_propensity"), (profile, "action_channel_propensity"),
    (profile, "holdout_action_propensity"), (profile, "propensity_excluding_actions"),
    (profile, "segment_action_costs"), (profile, "best_action_per_segment"), (profile, "logged_decision_costs"),
    (profile, "logging_policy_cost"), (profile, "shared_context_view"), (profile, "action_feature_view"),
    (profile, "categorical_tokens"), (profile, "numeric_tokens"),
    (examples, "candidate_rows"), (examples, "symmetric_candidate_rows"), (examples, "holdout_candidate_rows"),
    (examples, "preview_candidates"), (examples, "shared_lines"), (examples, "bandit_labels"),
    (examples, "action_lines"), (examples, "prepare_training_examples"), (examples, "prepare_holdout_examples"),
    (examples, "holdout_examples_with_training_stats"), (examples, "training_examples_round_trip"),
    (export, "strip_raw_markers"), (export, "relabel_label_costs"), (export, "clean_exported_examples"),
    (export, "exported_example_records"),
    (evaluate, "parsed_predictions"), (evaluate, "evaluate_prediction_runs"), (evaluate, "matched_predictions"),
    (evaluate, "ips_weighted_matches"), (evaluate, "matched_loss_by_run"), (evaluate, "policy_report_logged"),
    (evaluate, "loss_by_decision_date"), (evaluate, "describe_matched_costs"), (evaluate, "best_feature_limit"),
    (evaluate, "prediction_position_histogram"), (evaluate, "file_prediction_runs"), (evaluate, "fixed_rule_report"),
    (learn, "limited_features"), (learn, "crossed_features"), (learn, "hashed_features"),
    (learn, "table_cost_model_by_limit"), (learn, "dr_costs_by_limit"), (learn, "table_policy_saved"),
    (learn, "score_table_policies"), (learn, "progressive_table"),
]


@pytest.mark.parametrize("scale", ["sf0.001"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, module, name, scale):
    root = data_root(scale)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(getattr(module, name)(spark, root), duck(root, sql))


ODD_JOBS = [(prepare, "import_csv_logs"), (profile, "feature_level_profile"), (evaluate, "policy_uplift_intervals"), (prepare, "clean_decisions"), (prepare, "decision_field_rejects"), (prepare, "labelled_holdout"),
            (profile, "decision_totals"), (examples, "prepare_training_examples"), (export, "exported_example_records"),
            (evaluate, "evaluate_prediction_runs"), (learn, "progressive_table")]


@pytest.mark.parametrize("module,name", ODD_JOBS, ids=[n for _, n in ODD_JOBS])
def test_job_matches_reference_sql_on_odd_rows(spark, module, name):
    root = data_root("odd")
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(getattr(module, name)(spark, root), duck(root, sql))
