SELECT * FROM test_lift
