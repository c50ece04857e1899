"""DataFrame-to-DataFrame operators: edges, hosts, the crawl listing, ranks."""
