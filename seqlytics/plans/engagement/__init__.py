"""Features and models for predicting engagement with social posts: replies, reposts, comments and likes."""
