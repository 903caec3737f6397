"""Social media activity for collections: posts, engagement metrics and trends."""
