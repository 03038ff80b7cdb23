SELECT * FROM ownership_features
