"""Building blocks of the DuckDB reference SQL: the clean table as a common table expression."""

# The clean review table over the raw ``reviews`` view.
CLEAN_REVIEWS_SQL = """
WITH base AS (
  SELECT review_id, category, user_id, parent_asin, asin,
         CAST(CASE WHEN rating IS NULL OR isnan(rating) THEN 3.0 ELSE rating END AS FLOAT) AS rating,
         coalesce(title, 'Unknown') AS title, coalesce(text, '') AS text, images, ts_epoch,
         coalesce(helpful_vote, 0) AS helpful_vote,
         coalesce(verified_purchase, false) AS verified_purchase
  FROM reviews
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL
), users AS (
  SELECT user_id, count(*) AS user_review_count FROM base GROUP BY user_id
), products AS (
  SELECT parent_asin, count(*) AS product_review_count FROM base GROUP BY parent_asin
)
SELECT b.review_id, b.category, b.user_id, b.parent_asin, b.asin, b.rating, b.title, b.text,
       b.images, b.ts_epoch, b.helpful_vote, b.verified_purchase,
       u.user_review_count, p.product_review_count
FROM base b JOIN users u ON b.user_id = u.user_id
            JOIN products p ON b.parent_asin = p.parent_asin
WHERE u.user_review_count >= 5 AND p.product_review_count >= 5
"""


def over_clean(body: str, more_ctes: str = "") -> str:
    """SQL text that runs ``body`` with ``clean`` bound to the clean table.

    ``more_ctes`` adds further common table expressions after ``clean``.
    """
    extra = f",\n{more_ctes.strip()}" if more_ctes else ""
    return f"WITH clean AS ({CLEAN_REVIEWS_SQL}){extra}\n{body}"
