"""Analytics on the bipartite reviewer-product graph, in which each review is an edge."""
