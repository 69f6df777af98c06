"""Models trained on the data marts: ratings, facility types, relevance, segments and topics."""
