"""Every job with a SQL statement gives the same rows as DuckDB on the
dirty sample tables (nulls, repeated rows, repeated keys) and on sf0.001."""

import os

import pytest

from duckcheck import assert_matches
from weft.plans import graph, matrix, messages, profiles, recommender, reviews, text_index
from weft.streaming import jobs as streams

CASES = {
    "parse_friend_lists": (graph.parse_friend_lists, graph.PARSED_FRIEND_LISTS_SQL),
    "invalid_friend_tokens": (graph.invalid_friend_tokens, graph.INVALID_FRIEND_TOKENS_SQL),
    "friend_pairs": (graph.friend_pairs, graph.FRIEND_PAIRS_SQL),
    "one_sided_friendships": (graph.one_sided_friendships, graph.ONE_SIDED_FRIENDSHIPS_SQL),
    "friend_counts": (graph.friend_counts, graph.FRIEND_COUNTS_SQL),
    "mutual_friends": (graph.mutual_friends, graph.MUTUAL_FRIENDS_SQL),
    "mutual_friends_all_pairs": (graph.mutual_friends_all_pairs, graph.MUTUAL_LISTS_SQL),
    "mutual_friend_counts": (graph.mutual_friend_counts, graph.MUTUAL_FRIEND_COUNTS_SQL),
    "friend_recommendations": (graph.friend_recommendations, graph.FRIEND_RECOMMENDATIONS_SQL),
    "pairs_below_average": (graph.pairs_below_average, graph.PAIRS_BELOW_AVERAGE_SQL),
    "mutual_count_summary": (graph.mutual_count_summary, graph.MUTUAL_COUNT_SUMMARY_SQL),
    "triangle_count": (graph.triangle_count, graph.TRIANGLE_COUNT_SQL),
    "parse_profiles": (profiles.parse_profiles, profiles.PARSE_PROFILES_SQL),
    "invalid_birth_dates": (profiles.invalid_birth_dates, profiles.INVALID_BIRTH_DATES_SQL),
    "user_ages": (profiles.user_ages, profiles.USER_AGES_SQL),
    "friend_ages": (profiles.friend_ages, profiles.FRIEND_AGES_SQL),
    "youngest_friend_age": (profiles.youngest_friend_age, profiles.YOUNGEST_FRIEND_AGE_SQL),
    "mutual_friend_birthdays_all_pairs": (profiles.mutual_friend_birthdays_all_pairs,
                                          profiles.MUTUAL_FRIEND_BIRTHDAYS_ALL_PAIRS_SQL),
    "ratings_by_place": (reviews.ratings_by_place, reviews.RATINGS_BY_PLACE_SQL),
    "ratings_by_city": (reviews.ratings_by_city, reviews.RATINGS_BY_CITY_SQL),
    "most_reviewed_businesses": (reviews.most_reviewed_businesses, reviews.MOST_REVIEWED_BUSINESSES_SQL),
    "least_active_reviewers": (reviews.least_active_reviewers, reviews.LEAST_ACTIVE_REVIEWERS_SQL),
    "business_review_counts": (reviews.business_review_counts, reviews.BUSINESS_REVIEW_COUNTS_SQL),
    "reviewer_shares": (reviews.reviewer_shares, reviews.REVIEWER_SHARES_SQL),
    "reviewer_business_overlap": (reviews.reviewer_business_overlap, reviews.REVIEWER_BUSINESS_OVERLAP_SQL),
    "business_rating_trend": (reviews.business_rating_trend, reviews.BUSINESS_RATING_TREND_SQL),
    "posting_list_stats": (text_index.posting_list_stats, text_index.POSTING_LIST_STATS_SQL),
    "search_lines": (text_index.search_lines, text_index.SEARCH_LINES_SQL),
    "review_details": (reviews.review_details, reviews.REVIEW_DETAILS_SQL),
    "number_lines": (text_index.number_lines, text_index.NUMBER_LINES_SQL),
    "token_occurrences": (text_index.token_occurrences, text_index.TOKEN_OCCURRENCES_SQL),
    "inverted_index": (text_index.inverted_index, text_index.INVERTED_INDEX_SQL),
    "most_frequent_token": (text_index.most_frequent_token, text_index.MOST_FREQUENT_TOKEN_SQL),
    "token_frequencies": (text_index.token_frequencies, text_index.TOKEN_FREQUENCIES_SQL),
    "approx_frequent_tokens": (text_index.approx_frequent_tokens, text_index.APPROX_FREQUENT_TOKENS_SQL),
    "parse_matrix_rows": (matrix.parse_matrix_rows, matrix.PARSE_MATRIX_ROWS_SQL),
    "ragged_matrix_rows": (matrix.ragged_matrix_rows, matrix.RAGGED_MATRIX_ROWS_SQL),
    "matrix_product_rows": (matrix.matrix_product_rows, matrix.MATRIX_PRODUCT_ROWS_SQL),
    "matrix_product_entries": (matrix.matrix_product_entries, matrix.MATRIX_PRODUCT_ENTRIES_SQL),
    "similar_films": (recommender.similar_films, recommender.SIMILAR_FILMS_SQL),
    "blocked_matrix_product": (matrix.blocked_matrix_product, matrix.MATRIX_PRODUCT_ROWS_SQL),
    "extract_messages": (messages.extract_messages, messages.EXTRACT_MESSAGES_SQL),
    "malformed_feed_records": (messages.malformed_feed_records, messages.MALFORMED_FEED_RECORDS_SQL),
    "keyword_matches": (messages.keyword_matches, messages.KEYWORD_MATCHES_SQL),
    "clean_message_text": (messages.clean_message_text, messages.CLEAN_MESSAGE_TEXT_SQL),
    "topic_tags": (messages.topic_tags, messages.TOPIC_TAGS_SQL),
    "sentiment_scores": (messages.sentiment_scores, messages.SENTIMENT_SCORES_SQL),
    "sentiment_by_topic": (messages.sentiment_by_topic, messages.SENTIMENT_BY_TOPIC_SQL),
    "search_messages": (messages.search_messages, messages.SEARCH_MESSAGES_SQL),
    "busiest_review_period": (reviews.busiest_review_period, reviews.BUSIEST_REVIEW_PERIOD_SQL),
    "transposed_matrix_product": (matrix.transposed_matrix_product, matrix.TRANSPOSED_MATRIX_PRODUCT_SQL),
    "message_terms": (messages.message_terms, messages.MESSAGE_TERMS_SQL),
    "tfidf_weights": (messages.tfidf_weights, messages.TFIDF_WEIGHTS_SQL),
    "ratings_split": (recommender.ratings_split, recommender.RATINGS_SPLIT_SQL),
    "film_rating_summary": (recommender.film_rating_summary, recommender.FILM_RATING_SUMMARY_SQL),
    "genre_rating_summary": (recommender.genre_rating_summary, recommender.GENRE_RATING_SUMMARY_SQL),
    "review_star_distribution": (reviews.review_star_distribution, reviews.REVIEW_STAR_DISTRIBUTION_SQL),
    "message_table_stream": (streams.message_table_stream, streams.MESSAGE_TABLE_STREAM_SQL),
    "ingest_messages": (streams.ingest_messages, streams.INGEST_MESSAGES_SQL),
    "sentiment_stream": (streams.sentiment_stream, streams.SENTIMENT_STREAM_SQL),
    "sentiment_window_counts": (streams.sentiment_window_counts, streams.SENTIMENT_WINDOW_COUNTS_SQL),
    "trending_tags": (streams.trending_tags, streams.TRENDING_TAGS_SQL),
    "first_messages": (streams.first_messages, streams.FIRST_MESSAGES_SQL),
    "cumulative_snapshots": (streams.cumulative_snapshots, streams.CUMULATIVE_SNAPSHOTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_rows(spark, data_root, name):
    fn, sql = CASES[name]
    base = os.path.join(data_root, "odd")
    assert_matches(fn(spark, base), sql, base)


@pytest.mark.parametrize("name", ["mutual_friend_counts", "friend_counts", "parse_profiles",
                                  "review_details", "inverted_index", "extract_messages",
                                  "sentiment_scores", "tfidf_weights", "matrix_product_rows"])
def test_matches_duckdb_on_smallest_scale(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_matches(fn(spark, sf0001), sql, sf0001)
