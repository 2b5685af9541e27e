"""DuckDB SQL reference implementations of the split and evaluation queries."""

from ebbwatch.queries.panel_sql import WITH_PANEL, unpivot_categories_sql
from ebbwatch.schemas import MEASURES

_WITH_SCORES = f"""{WITH_PANEL},
    dates AS (
        SELECT active_date, count(*) AS n_rows, sum(count(*)) OVER (ORDER BY active_date) AS so_far,
            sum(count(*)) OVER () AS total,
            CASE WHEN 10 * so_far <= 8 * total THEN 'train' WHEN 10 * so_far <= 9 * total THEN 'test'
                ELSE 'validation' END AS split
        FROM panel GROUP BY active_date),
    scored AS (
        SELECT panel.*, split, CASE WHEN eom_equity >= 25 THEN 25 / (25 + eom_equity) ELSE 0 END AS score
        FROM panel JOIN dates USING (active_date)),
    curve AS (
        SELECT DISTINCT split, score AS threshold,
            sum(target) OVER upwards::BIGINT AS tp, sum(1 - target) OVER upwards::BIGINT AS fp,
            sum(target) OVER whole::BIGINT AS positives, sum(1 - target) OVER whole::BIGINT AS negatives
        FROM scored WINDOW whole AS (PARTITION BY split), upwards AS (PARTITION BY split ORDER BY score DESC)),
    measured AS (
        SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(positives, 0), 0) AS recall,
            2 * tp / (tp + fp + positives) AS f1
        FROM curve),
    reported AS (SELECT unnest(['train', 'validation']) AS split),
    best AS (SELECT * FROM measured WHERE split = 'test' ORDER BY f1 DESC, threshold LIMIT 1),
    decided AS (SELECT * FROM (SELECT *, (SELECT threshold FROM best) AS cut FROM scored) WHERE cut IS NOT NULL)"""


def _metrics_sql(group_keys: str, source: str) -> str:
    """Build SQL for confusion counts and classification metrics, computing ROC AUC from the positives' mean ranks."""
    return f"""
        SELECT {group_keys}, any_value(cut) AS threshold,
            count(*) FILTER (target = 1 AND score >= cut) AS tp, count(*) FILTER (target = 0 AND score >= cut) AS fp,
            count(*) FILTER (target = 1 AND score < cut) AS fn, count(*) FILTER (target = 0 AND score < cut) AS tn,
            (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
            coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
            (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc_label,
            (sum(target * mean_rank) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)
                AS roc_auc_score
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mean_rank
            FROM {source})
        GROUP BY {group_keys}"""


SPLIT_CUTOFFS = f"""{_WITH_SCORES}
    SELECT active_date, n_rows, so_far / total AS cumulative_share, split,
        CASE WHEN active_date <= (SELECT active_date FROM dates ORDER BY abs(10 * so_far - 8 * total), 1 LIMIT 1)
                THEN 'train'
            WHEN active_date <= (SELECT active_date FROM dates ORDER BY abs(10 * so_far - 9 * total), 1 LIMIT 1)
                THEN 'test'
            ELSE 'validation' END AS nearest_split
    FROM dates"""

CHRONOLOGICAL_SPLIT = f"""{_WITH_SCORES}
    SELECT account_id, row_no, active_date, target, split,
        CASE WHEN split = 'train' AND target = 1 THEN 1.5 ELSE 1 END::DOUBLE AS weight
    FROM scored"""

PRECISION_RECALL_CURVE = f"""{_WITH_SCORES}
    SELECT split, threshold, tp + fp AS n_predicted, tp, fp, precision, recall, f1 FROM measured"""

BEST_F1_THRESHOLD = f"""{_WITH_SCORES}
    SELECT threshold, tp, fp, positives - tp AS fn, precision, recall, f1 FROM best"""

ROC_CURVE = f"""{_WITH_SCORES}
    SELECT split, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
    FROM (SELECT * FROM curve
        UNION SELECT split, NULL, 0, 0, positives, negatives FROM reported LEFT JOIN curve USING (split))
    WHERE split != 'test'"""

_DECIDED_IF_ANY = "(FROM reported CROSS JOIN (SELECT threshold AS cut FROM best) LEFT JOIN scored USING (split))"
CLASSIFICATION_METRICS = _WITH_SCORES + _metrics_sql("split", _DECIDED_IF_ANY)

CONFUSION_MATRIX = f"""
    SELECT split, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
        unnest([tn, fp, fn, tp]) AS n_rows
    FROM ({CLASSIFICATION_METRICS})"""

_HELD_OUT_BY_CATEGORY = (
    f"({unpivot_categories_sql('decided')}) WHERE split = 'validation'"
)
METRICS_BY_SEGMENT = f"""{_WITH_SCORES}
    SELECT attribute, value, tp, fp, fn, tn, f1, roc_auc_score
    FROM ({_metrics_sql("attribute, value", _HELD_OUT_BY_CATEGORY)})"""

CHURN_LIFT = f"""{_WITH_SCORES},
    banded AS (
        SELECT *, ceil(10 * count(*) OVER (PARTITION BY split ORDER BY score DESC)
            / count(*) OVER (PARTITION BY split))::INT AS band
        FROM scored),
    bands AS (
        SELECT split, band, min(score) AS threshold, count(*) AS n_rows, sum(target)::BIGINT AS n_positive
        FROM banded GROUP BY split, band)
    SELECT *, sum(n_positive) OVER so_far / nullif(sum(n_positive) OVER whole, 0) AS recall,
        recall / (sum(n_rows) OVER so_far / sum(n_rows) OVER whole) AS lift
    FROM bands WINDOW whole AS (PARTITION BY split), so_far AS (PARTITION BY split ORDER BY band)"""

FEATURE_DRIFT = f"""{_WITH_SCORES},
    by_measure AS (
        SELECT account_id, row_no, split, unnest({list(MEASURES)}) AS measure,
            unnest([{", ".join(MEASURES)}]::DOUBLE[]) AS x
        FROM scored),
    lagged AS (
        SELECT *, [x, lag(x, 1) OVER history, lag(x, 2) OVER history, lag(x, 3) OVER history] AS recent
        FROM by_measure WINDOW history AS (PARTITION BY account_id, measure ORDER BY row_no)),
    by_feature AS (
        SELECT split, unnest(list_append(recent, list_avg(recent))) AS value,
            unnest([measure, measure || '_lag_1', measure || '_lag_2', measure || '_lag_3',
                'pred_moving_ave_' || measure]) AS feature
        FROM lagged WHERE split != 'test'),
    counts AS (
        SELECT feature, count(*) FILTER (split = 'train') AS earlier, count(*) FILTER (split != 'train') AS later
        FROM by_feature GROUP BY feature, (sign(value) * round(log2(1 + abs(value))))::INT),
    shares AS (
        SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER own AS p, (later + 0.5) / sum(later + 0.5) OVER own AS q
        FROM counts WINDOW own AS (PARTITION BY feature))
    SELECT feature, sum(earlier)::BIGINT AS n_earlier, sum(later)::BIGINT AS n_later,
        CASE WHEN n_earlier > 0 AND n_later > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index
    FROM shares GROUP BY feature"""
