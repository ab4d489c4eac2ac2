"""Column headers for the CSV files written by the analyses."""

# Column name -> CSV header, in the style of the input files.
CSV_HEADERS = {
    "customer_id": "CustomerID",
    "similar_customer_id": "SimilarCustomerID",
    "similarity_score": "SimilarityScore",
    "match_rank": "MatchRank",
    "cluster_no": "Cluster",
    "segment": "Segment",
    "recency": "Recency",
    "frequency": "Frequency",
    "total_value": "TotalValue",
    "avg_value": "AvgValue",
    "std_value": "StdValue",
    "frequency_log": "Frequency_log",
    "total_value_log": "TotalValue_log",
    "avg_value_log": "AvgValue_log",
    "clv": "CLV",
    "missing_feature": "MissingFeature",
}

# Row order is not guaranteed across part files, so the match rank is an explicit column.
LOOKALIKE_COLUMNS = (
    "customer_id",
    "similar_customer_id",
    "similarity_score",
    "match_rank",
)
