SELECT * FROM nested_credit
