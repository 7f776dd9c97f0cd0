"""From a crawled text corpus to training data: cleaning, labelling, deduplication, encoding and packing."""
