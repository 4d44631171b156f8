"""Small hand-written sheets with known results; all names and mails are made up for the tests."""

from conftest import grid

X = "Teammate does not exist"


def calendar(spark):
    return grid(spark, "cal", 1, "Exercise dates", {
        1: ["Sheet", "Release", "Due"],
        2: ["2", "24.4.2025", "01.05.2025"],
        3: ["3", "08.05.2025", "15.05.2025"],
        4: ["2", "01.01.2025", "02.01.2025"],
    })


def roster(spark):
    return grid(spark, "roster", 1, "Groups", {
        3: ["Team", "Name A", "Name B", "Name C", "Name D", "Mail A", "Mail B", "Mail C", "Mail D"],
        4: ["1", "Ada", "Ben", "Cy", "", "ada@example.org", "ben@example.org", "cy@example.org", ""],
        5: ["2", "Dee", "Eli", "", "", "dee@example.org", "", "", ""],
        6: ["2", "Zed", "", "Fay", "", "zed@example.org", "", "fay@example.org", ""],
        7: ["10", "Gus", "", "", "", "gus@example.org", "", "", ""],
        8: ["11", "", "", "", "", "", "", "", ""],
    }, width=9)


def form(spark):
    return grid(spark, "form_e2", 1, "Peer feedback, exercise 2", {
        1: ["Timestamp", "Id", "Name", "A", "B", "C", "D"],
        2: ["30/04/2025 10:00:00", "1A", "Ada", "5 great", "2 weak", "4 good", X],
        3: ["02/05/2025 00:00:00", "1A", "Ada", "5 great", "3 fair", X, X],
        4: ["01/05/2025 23:59:59", "1B", "Ben", "4 good", "4 good", "1 poor", X],
        5: ["01/05/2025 23:59:59", "1B", "Ben", "1 poor", "1 poor", "5 great", X],
        7: ["29/04/2025 09:00:00", "2A", "Dee", X, X, X, X],
        8: ["29/04/2025 09:30:00", "10A", "Gus", "2.5 weak", "1 poor", X, X],
    }, width=7)


def grading(spark):
    return grid(spark, "grade_e2", 1, "Tutorial 1 - Exercise 2", {
        1: ["Exercise 2"],
        3: ["Team", "Task 1 Points", "Task 2 Points", "Malus", "Total", "Task 1 Notes", "Task 2 Notes", "Malus Notes"],
        4: ["1", "7", "2.5", "-1.5", "8", "short", "", "late upload"],
        5: ["2", "4", "", "0", "4", "", "", "dropped note"],
        6: ["3", "1", "1", "", "2", "", "", ""],
        27: ["Team", "A", "B", "C", "D", "Notes A", "Notes B", "Notes C", "Notes D"],
        28: ["1", "", "-0.25", "0", "", "", "left early", "warned", ""],
        29: ["2", "", "-2", "", "", "", "no such member", "", ""],
        30: ["3", "", "", "", "", "", "", "", ""],
    }, width=9)
