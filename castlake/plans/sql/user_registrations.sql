SELECT username, registration_date FROM users
