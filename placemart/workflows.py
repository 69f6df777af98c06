"""Extract workflow types and the ticket commands that trigger them."""

FACILITY = "facility"
REVIEWS = "reviews"
REVIEWS_SEQUENTIAL = "reviews_sequential"
REVIEWS_RECENT_RELEVANCE = "reviews_recent_relevance"
SERP_RELEVANCE = "serp_relevance"

REVIEW_WORKFLOWS = (REVIEWS, REVIEWS_SEQUENTIAL, REVIEWS_RECENT_RELEVANCE)

# In order of precedence: "/run-reviews" is a prefix of the two commands before it.
COMMANDS = {
    "/run-facility": FACILITY,
    "/run-reviews-relevance": REVIEWS_RECENT_RELEVANCE,
    "/run-reviews-sequential": REVIEWS_SEQUENTIAL,
    "/run-reviews": REVIEWS,
}
