"""Command-line entry points for the end-to-end jobs.

    python -m revmine.cli profile REVIEWS OUT
    python -m revmine.cli state-ranking REVIEWS BUSINESSES OUT
    python -m revmine.cli son CASE SUPPORT VISITS OUT          (case 1 members, 2 businesses)
    python -m revmine.cli son-qualified K SUPPORT VISITS OUT
    python -m revmine.cli similar-businesses VISITS OUT
    python -m revmine.cli predict TRAIN QUERIES CASE OUT       (1 ALS, 2 user-based, 3 item-based)
    python -m revmine.cli communities USERS OUT
    python -m revmine.cli rules SUPPORT CONFIDENCE VISITS OUT
    python -m revmine.cli split-ratings REVIEWS TRAIN_OUT VALIDATION_OUT
    python -m revmine.cli load-reviews REVIEWS OUT_DIR

Inputs may be Parquet, JSON lines or CSV, chosen by the file suffix.
"""

from __future__ import annotations

import argparse

from revmine.plans import graph, itemsets, recommend, reviews, similarity
from revmine.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revmine")
    sub = parser.add_subparsers(dest="job", required=True)
    sub.add_parser("profile").add_argument("paths", nargs=2)
    sub.add_parser("state-ranking").add_argument("paths", nargs=3)
    son = sub.add_parser("son")
    son.add_argument("case", type=int, choices=[1, 2])
    son.add_argument("support", type=int)
    son.add_argument("paths", nargs=2)
    qual = sub.add_parser("son-qualified")
    qual.add_argument("k", type=int)
    qual.add_argument("support", type=int)
    qual.add_argument("paths", nargs=2)
    sub.add_parser("similar-businesses").add_argument("paths", nargs=2)
    pred = sub.add_parser("predict")
    pred.add_argument("paths", nargs=2)
    pred.add_argument("case", type=int, choices=[1, 2, 3])
    pred.add_argument("out")
    sub.add_parser("communities").add_argument("paths", nargs=2)
    rules = sub.add_parser("rules")
    rules.add_argument("support", type=int)
    rules.add_argument("confidence", type=float)
    rules.add_argument("paths", nargs=2)
    sub.add_parser("split-ratings").add_argument("paths", nargs=3)
    sub.add_parser("load-reviews").add_argument("paths", nargs=2)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "profile":
        reviews.run_review_profile_job(spark, *args.paths)
    elif args.job == "state-ranking":
        for state, stars in reviews.run_state_ranking_job(spark, *args.paths):
            print(f"{state},{stars}")
    elif args.job == "son":
        itemsets.run_son_job(spark, args.case, args.support, *args.paths)
    elif args.job == "son-qualified":
        itemsets.run_son_job(spark, 1, args.support, *args.paths, k=args.k)
    elif args.job == "similar-businesses":
        similarity.run_similar_businesses_job(spark, *args.paths)
    elif args.job == "predict":
        recommend.run_prediction_job(spark, args.paths[0], args.paths[1], args.case, args.out)
    elif args.job == "communities":
        graph.run_friend_communities(spark, *args.paths)
    elif args.job == "rules":
        itemsets.run_association_rules_job(spark, args.support, args.confidence, *args.paths)
    elif args.job == "split-ratings":
        recommend.run_rating_split_job(spark, *args.paths)
    elif args.job == "load-reviews":
        reviews.run_load_reviews(spark, *args.paths)


if __name__ == "__main__":
    main()
