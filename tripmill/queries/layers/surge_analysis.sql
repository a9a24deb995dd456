SELECT * FROM surge
