"""Models on trip tables: tip regression, explanations, tuning, classifiers, trees and segments."""
