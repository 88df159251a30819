SELECT * FROM $preprocess_test_features
